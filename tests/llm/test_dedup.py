import random
import tempfile
from collections import defaultdict

from rivulet.llm.exact_dedup import DigestIndex, deduplicate, without_copies
from rivulet.llm.simhash import covering_masks, fingerprint, linked_fingerprints, near_duplicates, without_near_duplicates
from rivulet.operators.components import component_labels


def index(spark):
    return DigestIndex(spark, tempfile.mkdtemp() + "/index", buckets=4)


def test_longest_copy_stays_then_smallest_id(spark, odd_docs):
    rows = deduplicate(odd_docs, index(spark)).collect()
    assert len(rows) == 12
    fate = defaultdict(list)
    for r in rows:
        fate[r.doc_id].append((r.keep_id, r.group_size, r.kept))
    assert fate[8] == [(8, 4, True)]  # the same text with more blanks
    assert fate[1] == [(8, 4, False)] and fate[2] == [(8, 4, False)] * 2
    assert fate[3] == [(3, 5, True)] and fate[4] == [(3, 5, False)]
    assert sum(r.kept for r in rows) == len({r.text_sha256 for r in rows})


def test_later_batches_meet_the_index(spark, odd_docs, no_docs):
    known = index(spark)
    first = without_copies(odd_docs.filter("doc_id < 4"), known, batch="one")
    assert sorted(r.doc_id for r in first.collect()) == [1, 3] and first.columns == odd_docs.columns
    again = deduplicate(odd_docs.filter("doc_id < 4"), known, batch="one")
    assert sum(r.kept for r in again.collect()) == 2  # a repeated run decides the same
    later = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(odd_docs.filter("doc_id > 5"), known, batch="two").collect()}
    assert later == {6: (6, True), 7: (7, True), 8: (1, False)}
    assert deduplicate(no_docs, known).count() == 0


def test_every_near_pair_shares_a_table():
    masks = covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def test_fingerprint_links_equal_all_pairs(spark):
    rnd = random.Random(4)
    prints = {0}
    for _ in range(40):
        x = rnd.getrandbits(64)
        for _ in range(rnd.randint(1, 8)):
            prints.add(x)
            x ^= (1 << rnd.randrange(64)) | (1 << rnd.randrange(64)) | (1 << rnd.randrange(64)) * rnd.randint(0, 1)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    for distance in (1, 2, 3):
        parent = {p: p for p in prints}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a in prints:
            for b in prints:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                    ra, rb = sorted((root(a), root(b)))
                    parent[rb] = ra
        df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
        got = {r.node: r.cluster for r in component_labels(linked_fingerprints(df, distance)).collect()}
        assert {p: got.get(p, p) for p in prints} == {p: root(p) for p in prints}


def test_near_duplicates_of_odd_rows(spark, odd_docs, no_docs):
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("A B", 3) == fingerprint("a  b", 3) != fingerprint("b a", 3)
    found = near_duplicates(odd_docs, 3, 2)
    assert {r.component_id for r in found.filter("fingerprint = 0").collect()} == {3}
    assert found.count() == 12
    kept = without_near_duplicates(odd_docs, 3, 2)
    assert kept.columns == odd_docs.columns
    assert kept.count() == found.select("component_id").distinct().count()
    assert without_near_duplicates(no_docs).count() == 0
