from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from roofatlas.llm import components, simhash


def brute_components(values, linked):
    """Smallest member of each value's component, by repeated union."""
    group = {v: {v} for v in values}
    for a, b in combinations(values, 2):
        if linked(a, b) and group[a] is not group[b]:
            group[a] |= group[b]
            for v in group[b]:
                group[v] = group[a]
    return {v: min(group[v]) for v in values}


def test_fingerprint_by_its_definition():
    hashes = [xxh64_intdigest(s.encode(), 42) for s in ("ab c É", "c É d", "É d ab", "d ab c")]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.simhash("AB  c\tÉ\nD ab C", 3) % (1 << 64) == expected
    assert simhash.simhash("One Two", 3) % (1 << 64) == xxh64_intdigest(b"one two", 42)
    assert simhash.simhash(" \n", 3) == 0


def test_trees_find_the_same_groups_as_all_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype="u8")
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4000, 3)).astype("u8"), axis=1)
    values = np.unique(centres[rng.integers(0, 40, 4000)] ^ flips).view("i8")
    shard = np.sort(rng.integers(0, 3, len(values)))
    first = simhash.forest_links(shard, values, 2)
    for s in range(3):
        own = np.flatnonzero(shard == s)
        near = np.bitwise_count(values[own].view("u8")[:, None] ^ values[own].view("u8")) <= 2
        expected = np.arange(len(own))
        while True:
            new = np.where(near, expected, len(own)).min(axis=1)
            if (new == expected).all():
                break
            expected = new
        assert (first[own] == own[expected]).all()


def test_links_over_shards_and_dense_groups(spark):
    rng = np.random.default_rng(4)
    dense = [int(x) for x in (np.uint64(77) ^ rng.integers(0, 1 << 12, 300, dtype="u8")).view("i8")]
    chain = [(1 << k) - 1 for k in range(0, 63, 2)]
    values = sorted({*dense, *chain, -1, -2, 0, 1 << 62})
    prints = spark.createDataFrame([(v,) for v in values], "print bigint")
    found = dict(map(tuple, components.connected_components(simhash.near_links(prints)).collect()))
    expected = brute_components(values, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)
    assert {v: found.get(v, v) for v in values} == expected


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(6, 60)] + [(3, 3), (61, 59), (61, 59)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    rows = found.collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == {k: 100 for k in range(100, 161)} | {k: 5 for k in [*range(5, 60), 61]}
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_one_document_of_each_group_stays(documents):
    text = " ".join(f"word{k}" for k in range(400))
    docs = documents(
        (7, text), (3, text.upper()), (9, text + " "), (4, "another text of its own"), (4, "another text of its own"),
        (5, None), (6, ""), (None, "no id here at all"), (None, "no id here at all"), (8, "short"),
    )
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(7, 3), (3, 3), (9, 3), (4, 4), (5, 5), (6, 5), (None, None), (8, 8)}
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.where("doc_id <> 5 or doc_id is null").collect()) == [
        (0, "no id here at all"), (3, text.upper()), (4, "another text of its own"), (8, "short"),
    ]
    assert kept.where("doc_id = 5").count() == 1
    assert simhash.keep_one_each(docs.limit(0)).count() == 0


def test_groups_that_share_an_id_all_keep_a_document(documents):
    texts = [" ".join(f"{name}{k}" for k in range(50)) for name in ("first", "second", "third")]
    docs = documents((1, texts[0]), (1, texts[1]), (2, texts[1].upper()), (1, texts[1]), (None, texts[2]), (None, texts[2].upper()), (None, texts[0]))
    kept = sorted((r.doc_id or 0, r.text.lower()) for r in simhash.keep_one_each(docs).collect())
    assert kept == [(0, texts[2]), (1, texts[0]), (1, texts[1])]
