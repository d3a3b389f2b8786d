"""A small synthetic dataset of labelled URLs, built from keywords of blocked and allowed sites."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from linewright.llm.starter.prose import Prose

TRAINING_URLS = 4000

# Keywords typical of gambling, adult, pharma, spam, advertising, piracy and phishing sites.
BLOCKED_WORDS = (
    "casino poker slots jackpot roulette bets betting gamble lottery "
    "adult porn xxx sex escort nude erotic "
    "pills viagra cialis steroids "
    "spam scam clickbait linkfarm payday replica giveaway "
    "ads adserver advert tracker popunder affiliate "
    "warez torrent keygen cracked pirate "
    "malware phishing"
).split()
# Keywords typical of benign sites, and neutral keywords that appear in both classes.
ALLOWED_WORDS = (
    "news wiki docs library science university school museum journal research health travel "
    "recipes garden history music books weather sports forum city council energy software "
    "article about archive guide support education nature finance culture roads essex alphabet"
).split()
NEUTRAL_WORDS = (
    "best top online my the world daily free cheap win hub club zone shop 24".split()
)


def generate_labelled_urls(
    spark: SparkSession, count: int = TRAINING_URLS, seed: int = 1
) -> DataFrame:
    """Generate `(url, blocked)` rows. Both classes share URL formats; only keywords differ."""
    prose = Prose(seed)
    labels = [prose.chance(0.35) for _ in range(count)]
    rows_json = json.dumps(
        [{"url": _random_url(prose, blocked), "blocked": blocked} for blocked in labels]
    )
    rows = from_json(lit(rows_json), "array<struct<url: string, blocked: boolean>>")
    return spark.range(1, numPartitions=1).select(inline(rows))


def _random_url(prose: Prose, blocked: bool) -> str:
    def sample_benign_words(max_count: int) -> list[str]:
        options = (
            prose.choice(ALLOWED_WORDS),
            prose.choice(NEUTRAL_WORDS),
            prose.name(),
        )
        return prose.sample(options, prose.randint(0, max_count))

    host_words = sample_benign_words(1)
    path_segments = sample_benign_words(2)
    keyword = prose.choice(
        BLOCKED_WORDS if blocked else [*ALLOWED_WORDS, *[prose.name()] * 30]
    )
    target = host_words if not host_words or prose.chance(0.7) else path_segments
    target.insert(prose.randint(0, len(target)), keyword)

    subdomain = prose.choice(["", "", "www.", "m.", "blog.", "cdn."])
    suffix = prose.choice(
        ["example", "test", "example.com", "example.org", "example.net"]
    )
    language = prose.choice([[], [], ["en"], ["en"], ["de"], ["fr"], ["es"]])
    page = prose.choice(["", "{}", "{}/", "{}.html", "index.php"]).format(
        prose.randrange(99999)
    )
    host = f"{subdomain}{prose.choice(['-', '-', '']).join(host_words)}.{suffix}"
    return f"https://{host}/{'/'.join([*language, *path_segments, page])}"
