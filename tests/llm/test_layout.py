import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm import hash_tree, packing, source_mix, token_records, tokens
from rivulet.llm.tokens import Encoder, tokenizer_file

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.mark.parametrize("as_text", [False, True])
@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_the_tokenizer(name, as_text):
    ours, plain = Encoder(tokenizer_file(name), as_text), Tokenizer.from_file(tokenizer_file(name))
    plain.encode_special_tokens = as_text
    rnd = random.Random(5)
    parts = ["it's", "We'll", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "é", "é", "́", "Σ", "12", "_", "...", "!",
             "漢字", "🙂", "word", "Word", "<|endoftext|>", "<|EndOfText|>", "<|startoftext|>", "\r\n", "ß", "'"]
    for _ in range(3000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 12)))
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", FILES)
def test_new_words_of_many_texts_are_encoded_in_one_call(name, monkeypatch):
    ours, plain, calls = Encoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name)), []

    class Counted:
        encode = ours.tokenizer.encode

        def encode_batch_fast(self, pieces, **options):
            calls.append(pieces)
            return plain.encode_batch_fast(pieces, **options)

    ours.tokenizer = Counted()
    texts = [f"word{i} é {i % 7}\n" for i in range(200)] + [None, "", "x" * 100, "a<|endoftext|>b"]
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(i, "<u4").tolist() for i in ours.ids_of(texts)] == want and len(calls) == 1
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    monkeypatch.setattr(tokens, "TOGETHER", 100)
    ours.known.clear()
    assert [np.frombuffer(i, "<u4").tolist() for i in ours.ids_of(texts)] == want and len(ours.known) == 50


def test_records_round_trip(spark, odd_docs, no_docs):
    path, tokenizer = tempfile.mkdtemp() + "/records", tokenizer_file(FILES[0])
    token_records.write_records(odd_docs, path, tokenizer, end_id=2, file_bytes=50_000)
    encode = Encoder(tokenizer).ids
    want = Counter((r.doc_id, tuple(np.frombuffer(encode(r.text), "<u4")) + (2,)) for r in odd_docs.collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in token_records.read_shuffled(spark, path, seed=1).collect()) == want
    index = token_records.read_index(spark, path).orderBy("start").collect()
    assert [r.start for r in index] == np.cumsum([0] + [r.n_tokens for r in index])[:-1].tolist()
    ids = [r.doc_id for r in index]
    assert ids[:3] == [None] * 3 and ids[3:] == sorted(ids[3:]) and index[-1].file > 0
    token_records.write_records(no_docs, path + "2", tokenizer, end_id=2)
    assert token_records.read_index(spark, path + "2").count() == 0


def test_damaged_records_are_refused():
    data = bytearray(token_records.frame(7, np.array([1, 70_000], "<u4")))
    assert token_records.record(memoryview(data), 0)[1].tolist() == [1, 70_000]
    data[-6] ^= 1
    with pytest.raises(ValueError):
        token_records.record(memoryview(data), 0)


def test_plans_place_every_piece_once():
    rnd = random.Random(0)
    for _ in range(500):
        capacity = rnd.choice([1, 2, 5, 10, 16])
        counts = {n: rnd.randint(0, 6) for n in range(1, capacity + 1)}
        plan, placed, sequences = packing.Plan(counts, capacity), Counter(), defaultdict(list)
        for length, first, count, sequence, offset, each in plan.runs:
            assert first == placed[length]
            placed[length] += count
            for i in range(count):
                sequences[sequence + i // each].append((offset + i % each * length, length))
        assert placed == Counter({n: c for n, c in counts.items() if c}) and len(sequences) == plan.sequences
        for pieces in sequences.values():
            ends = np.cumsum([n for _, n in sorted(pieces)]).tolist()
            assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_dominating_sets_of_three_save_a_sequence():
    assert packing.Plan({5: 1, 7: 2, 9: 1, 16: 1, 19: 1}, 32).sequences == 2


def test_packed_documents(odd_docs, no_docs):
    tokenizer = tokenizer_file(FILES[1])
    rows = packing.pack(odd_docs, tokenizer, end_id=2, capacity=64, keep_ids=True).collect()
    encode = Encoder(tokenizer).ids
    assert sum(r.length for r in rows) == sum(len(encode(r.text)) // 4 + 1 for r in odd_docs.collect())
    assert all(r.length == 64 or r.piece == 0 for r in rows) and all(len(r.ids) == 4 * r.length for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)]).tolist()
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack(no_docs, tokenizer, end_id=2).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark, odd_docs, no_docs):
    tree = hash_tree.even_tree(2, 2, 4)
    more = hash_tree.grown(tree, 16)
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"))
    rows = hash_tree.place(ids, tree).withColumn("then", hash_tree.shard_of(F.col("doc_id"), more)).collect()
    assert all(r.then in (r.shard, 16) for r in rows)
    for shard in range(16):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
        assert 1000 < sum(r.shard == shard for r in rows) < 1500
    assert hash_tree.place(odd_docs, tree).count() == 12 and hash_tree.place(no_docs, tree).count() == 0


def test_mix_meets_its_targets(odd_docs, no_docs):
    rows = source_mix.mix(odd_docs).collect()
    taken, sizes, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or "")) and r.taken <= 2 * r.size
        taken[r.doc.source] += r.taken
        sizes[r.doc.source] += r.size
        target[r.doc.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(target[s] <= 2 * sizes[s] and abs(taken[s] - target[s]) <= 2 for s in sizes)
    mixed = source_mix.mixed(odd_docs)
    words = mixed.select(F.sum(source_mix.word_count(F.col("text")))).first()[0]
    assert mixed.columns == odd_docs.columns and words == sum(taken.values())
    assert source_mix.mixed(no_docs).count() == 0
