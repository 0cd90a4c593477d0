"""SimHash groups against a brute-force comparison of all pairs."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from subflow.llm import simhash
from subflow.llm.components import connected_components

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits):
    """Smallest key reachable by links of at most ``max_bits`` bits."""
    found = {k: k for k in prints}
    while True:
        new = {k: min(found[o] for o in prints if (prints[o] ^ prints[k]).bit_count() <= max_bits) for k in prints}
        if new == found:
            return found
        found = new


def texts():
    rng = np.random.default_rng(5)
    out = [None, "", " \t\n", "One", "one", "Two words", "ÀÉ àé", "a\x1cb c\x85d e", "x" * 5000]
    for _ in range(12):
        words = list(rng.choice(WORDS, 120))
        for _ in range(8):
            out.append(" ".join(words))
            words[rng.integers(120)] = "changed"
    return out + ["word " * 70_000]


def test_groups_equal_brute_force(spark):
    rows = [(i * 3 - 40, t) for i, t in enumerate(texts())]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    prints = {i: fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == groups(prints, 3)


def test_nulls_repeats_extra_columns_and_no_rows(spark):
    rows = [(None, "a b c", "x"), (7, "a b c", None), (7, "a b c", "y"), (None, "some other text here", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("group_size", [1, 20, 1 << 20])
def test_links_join_every_near_pair(spark, group_size):
    rng = np.random.default_rng(1)
    prints = set()
    for base in rng.integers(-(2**63), 2**63 - 1, 15):
        for _ in range(30):
            flips = np.bitwise_xor.reduce(np.int64(1) << rng.integers(0, 63, rng.integers(0, 4)), initial=np.int64(0))
            prints.add(int(base ^ flips))
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    roots = connected_components(simhash.near_links(df, 3, group_size)).collect()
    found = {p: p for p in prints} | {r.node: r.root for r in roots}
    assert found == groups({p: p & (2**64 - 1) for p in prints}, 3)


@pytest.mark.parametrize("rows", [1, 7, 1_000])
def test_tries_stay_whole(rows):
    tries = np.sort(np.random.default_rng(rows).integers(-9, 9, 300)).tolist() + [10] * 60
    batches = [pa.record_batch([tries[i : i + 8]], ["trie"]) for i in range(0, len(tries), 8)]
    tables = [t["trie"].to_pylist() for t in simhash.whole_tries(iter([batches[0][:0], *batches]), rows)]
    assert [x for t in tables for x in t] == tries
    assert all(a[-1] < b[0] and len(a) >= rows for a, b in zip(tables, tables[1:], strict=False))
    assert list(simhash.whole_tries(iter([]))) == []


def test_dense_ball_of_fingerprints():
    values = np.array([sum(1 << b for b in {i % 64, i // 64 % 64}) for i in range(4096)], np.uint64)
    values = np.unique(values)
    join = simhash.TrieJoin(values, 3)
    join.walk(np.array([[0, len(values), 0, len(values), 0]]))
    assert (join.root == 0).all()


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(0, 60) if i % 20 != 19] + [(100, 100), (200, 150)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    expected = {i: i // 20 * 20 for i in range(60)} | {200: 150, 150: 150}
    assert {r.node: r.root for r in found} == expected


def test_one_row_of_each_group_stays(spark):
    rows = [(5, "a b c d", "x"), (3, "a b c d", "y"), (3, "a b c d", "y"), (9, "quite another text", "z"), (None, "a b c d", "w"), (None, "no id at all", "v"), (8, None, "u")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.row for r in kept.collect()) == ["u", "v", "y", "z"]
