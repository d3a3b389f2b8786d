import random

import pytest

from linewright.sources import keyed
from linewright.sources.keyed import KeyedTable
from linewright.sources.warehouse import Warehouse
from tests.support import table


@pytest.mark.parametrize(("kind", "spell"), [("long", int), ("string", "é{}".format)])
def test_updates_scattered_new_and_skewed_keys(
    spark, tmp_path, monkeypatch, kind, spell
):
    def make_rows(counts):
        return [(spell(key), number) for key in counts for number in range(counts[key])]

    def make_df(counts):
        return table(spark, f"key {kind}, number long", make_rows(counts))

    monkeypatch.setattr(keyed, "FILE_ROWS", 12)
    rng, counts = random.Random(1), dict.fromkeys(range(0, 100, 2), 1) | {40: 30}
    keyed_table = KeyedTable("t", ("key", "number"))
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.release() as release:
        keyed_table.create(release, make_df(counts))

    random_key_batches = [rng.sample(range(100), 3) for _ in range(2)]
    for update_keys in ([41], [-5, 40, 200], [39, 42], *random_key_batches, [40]):
        with warehouse.release() as release:
            excerpt = keyed_table.excerpt(
                release, make_df(dict.fromkeys(update_keys, 1)), ["key"]
            )
            expected = make_rows({key: counts.get(key, 0) for key in update_keys})
            assert (
                sorted(excerpt.matching.collect()) == sorted(expected)
                and excerpt.other_files
            )
            new_counts = {key: rng.choice([0, 1, 20]) for key in update_keys}
            excerpt.replace(make_df(new_counts))
        counts |= new_counts
    assert sorted(warehouse.read("t").collect()) == sorted(make_rows(counts))
