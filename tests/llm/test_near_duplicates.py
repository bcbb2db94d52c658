"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lakeprofile.llm import near_duplicates as near_duplicates_module, tables
from lakeprofile.llm.components import connected_components
from lakeprofile.llm.near_duplicates import near_duplicates, without_near_duplicates


def shingles(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def all_pairs(rows, size, percent=80):
    """Component of every id by comparing every pair of texts."""
    sets = {i: shingles(text, size) for i, text in rows}
    lowest = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return {i: (len(sets[i]), lowest[i]) for i in sets}


def made_up_rows():
    """Invented words: copies of a few texts with ever more changes, so that groups hang together by chains."""
    chance = random.Random(3)
    rows = []
    for _ in range(12):
        words = [f"w{chance.randrange(500)}" for _ in range(chance.randrange(40, 120))]
        for _ in range(chance.randrange(1, 9)):
            rows.append(" ".join(words))
            words = list(words)
            for _ in range(chance.randrange(0, 6)):
                words[chance.randrange(len(words))] = f"x{chance.randrange(10**6)}"
    rows += [None, "", " \t\n", "one", "ONE", "one two", "two one", "Ä ä", "ä ä", "a b c"]
    chance.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, size):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(1)).withColumn("key", F.lit("clash"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, shingle_words=size).collect()}
    assert found == all_pairs(rows, size)


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    """Edited copies of one invented text, most of them too far from each other to link, in blocks of a few sets."""
    for name, value in {"FEW_PAIRS": 10**9, "CROWDED": 2, "BLOCK_SETS": 7, "BLOCK_BITS": 128}.items():
        monkeypatch.setattr(near_duplicates_module, name, value)
    chance = random.Random(5)
    rows = []
    for i in range(60):
        words = [f"w{x}" for x in range(100)]
        for _ in range(chance.randrange(3, 9)):
            words[chance.randrange(100)] = f"x{chance.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(i + 100, text) for i, text in made_up_rows()]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == all_pairs(rows, 2)


def test_bundled_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, shingle_words=2).collect()}
    assert found == all_pairs(rows, 2)


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(4, text, "a"), (2, text, "b"), (2, text, "b"), (None, text, "c"), (7, None, "d"), (8, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long".replace("component long", "component string"))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component for r in kept.collect()) == ["b", "c", "d", "e"]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 3), (5, 4)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {3: 3, 4: 4, 5: 4}


def test_documents_without_copies_stay_where_they_are(spark):
    """Only documents that may be left out are shuffled with their texts; these invented texts have nothing in common."""
    docs = spark.range(0, 40, 1, 4).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 30), x -> concat('w', id, 'x', x))) AS text")
    places = [{r.doc_id: r.place for r in df.withColumn("place", F.spark_partition_id()).collect()} for df in (docs, without_near_duplicates(docs))]
    assert places[0] == places[1]


def test_parts_by_keys(spark, monkeypatch):
    rows = spark.sql("SELECT id AS doc_id, 'a' AS map FROM range(-500, 500) UNION ALL SELECT null, 'b'")
    keys = spark.sql("SELECT id * 50 AS doc_id FROM range(-5, 5)")
    for bits in (1 << 15, 0):
        monkeypatch.setattr(tables, "BITS_PER_KEY", bits)
        touched, untouched = ([r.doc_id for r in part.collect()] for part in tables.parted_by_keys(rows, "doc_id", keys))
        assert sorted(x for x in touched + untouched if x is not None) == list(range(-500, 500))
        assert {i * 50 for i in range(-5, 5)} <= set(touched) and len(touched) < 20 and None in untouched


def test_full_sets_are_sent_for_likely_links_only(spark, monkeypatch):
    """Invented texts: edited copies that share about two thirds of their word pairs, and one pair of close copies."""
    asked, saved = [], near_duplicates_module.saved

    def watched(df, purpose):
        table = saved(df, purpose)
        if purpose == "asked-sets":
            asked.extend(r[0] for r in table.collect())
        return table

    monkeypatch.setattr(near_duplicates_module, "saved", watched)
    chance = random.Random(11)
    rows = []
    for i in range(40):
        words = [f"w{x}" for x in range(200)]
        for place in chance.sample(range(200), 11):
            words[place] = f"x{chance.randrange(10**9)}"
        rows.append((i, " ".join(words)))
    rows.append((40, rows[7][1] + " end"))
    for crowded in (8, 10**6):
        monkeypatch.setattr(near_duplicates_module, "CROWDED", crowded)
        asked.clear()
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == all_pairs(rows, 2)
        assert set(asked) == {7, 40}
