"""Production settings shared by the predefined jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from linewright.llm.mixing import SourceMix, round_robin_weights
from linewright.llm.quality import QualityClassifier
from linewright.llm.urls import ALLOW, BLOCK

MIN_QUALITY = 0.3
LABEL_FOLDS = 5

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

SHARDS = 16

VECTOR_SCALE = 1024
QUERY_STRIDE = 100
NEIGHBOURS = 10

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the held-out evaluation fold. False for a null id."""
    return (crc32(doc_id.cast("string").cast("binary")) % LABEL_FOLDS).eqNullSafe(0)


def quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a quality classifier, excluding the labels in the held-out fold."""
    return QualityClassifier.fit(docs, labels.where(~is_held_out(col("doc_id"))))


def build_source_mix(docs: DataFrame) -> SourceMix:
    """Build a mix that assigns `SOURCE_WEIGHTS` to the sources in round-robin order."""
    return SourceMix(
        docs, round_robin_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )
