"""Text operators against plain brute-force versions on small made-up documents."""

import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from millrace.llm import (
    boosted_trees, id_coder, mixing, near_duplicates, packing, quality, repeated_text, sharding, token_output, toxicity,
)
from millrace.llm.token_ids import WordTokenizer, read_tokenizer

WORD = r"[^\x20\x09-\x0D]+"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _texts(corpus):
    return [(r.doc_id, r.text or "") for r in corpus.collect()]


def test_near_duplicate_groups(corpus):
    prints = {}
    for doc, text in _texts(corpus):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    want = {(d, f"{prints[d]:016x}", group[d]) for d in prints}
    got = _rows(near_duplicates.near_duplicate_groups(corpus))
    assert set(got) == want and len(got) == corpus.count()


def test_different_texts_stay_without_ids_or_with_equal_ones(spark):
    rng = np.random.default_rng(7)
    text = [" ".join(rng.choice(list("abcdefghijklmnop"), 90)) for _ in range(7)]
    rows = [(None, text[0]), (None, text[1]), (None, text[1]), (5, text[2]), (5, text[3]), (5, text[3]),
            (6, text[4]), (None, text[4]), (8, text[5]), (7, text[5]), (9, text[6]), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    kept = [(r.doc_id, r.text or "") for r in near_duplicates.keep_first_of_groups(docs).collect()]
    want = [(None, text[0]), (None, text[1]), (5, text[2]), (5, text[3]), (6, text[4]), (7, text[5]), (9, text[6]), (None, "")]
    assert sorted(kept, key=repr) == sorted(want, key=repr)


def test_thresholds_miss_no_pair():
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 2**63, 500).astype(np.uint64)
    for total in (100, 10**6, 10**9):
        parts, thresholds = near_duplicates.plan_search(sample, total, 3)
        assert sorted(b for p in parts for b in p) == list(range(64))
        assert sum(thresholds) == 3 - len(parts) + 1


def test_remove_repeats(corpus):
    texts = [(d, t.encode()) for d, t in _texts(corpus)]
    length = repeated_text.LENGTH
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    want = []
    for doc, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        want.append((doc, len(text), int(gone.sum()), spans, kept))
    cut = repeated_text.remove_repeats(corpus).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert [(*r[:4], bytes(r[4])) for r in _rows(cut)] == sorted(want, key=lambda r: repr((*r[:4], bytearray(r[4]))))


def test_repeat_search_leaves_no_shuffled_data(spark, corpus):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    cut = repeated_text.remove_repeats(corpus)
    deadline = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left
    assert cut.count() == corpus.count()


def test_packing_fills_sequences(corpus, tokenizer_file):
    capacity, tokenizer = 256, Tokenizer.from_file(tokenizer_file)
    packed = packing.pack_documents(corpus, read_tokenizer(tokenizer_file), 1, capacity).collect()
    want, total = [], 0
    for doc, text in _texts(corpus):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        want += [(doc, i // capacity, i, len(p), zlib.crc32(p.tobytes())) for i in range(0, len(ids), capacity) for p in [ids[i : i + capacity]]]
    assert sorted(tuple(r)[:5] for r in packed) == sorted(want)
    used = Counter()
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == used[row.sequence_id]
        used[row.sequence_id] += row.length
    assert max(used.values()) <= capacity and len(used) <= -(-total // capacity) * 1.05 + 1


def test_packing_plan_uses_every_piece_once():
    rng = np.random.default_rng(3)
    for _ in range(30):
        counts = np.r_[0, rng.integers(0, 9, 40)] * (rng.random(41) < 0.5)
        used = Counter()
        for lengths, times in packing.plan_sequences(counts):
            assert sum(lengths) <= 40 and times > 0
            for length in lengths:
                used[length] += times
        assert all(used[n] == counts[n] for n in range(1, 41))


def test_token_files_read_back(corpus, tokenizer_file, tmp_path):
    tokenizer, start, want = Tokenizer.from_file(tokenizer_file), 0, []
    for doc, text in sorted(_texts(corpus)):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    token_output.write_tokens(corpus, read_tokenizer(tokenizer_file), 2, f"{tmp_path}/ids")
    assert _rows(token_output.read_tokens(corpus.sparkSession, f"{tmp_path}/ids")) == sorted(want, key=repr)


def test_id_coder_round_trip_and_damage():
    rng = np.random.default_rng(0)
    for ids in (np.zeros(0, int), np.array([65535]), np.zeros(9000, int), rng.integers(0, 65536, 9000), rng.zipf(1.3, 20_000) % 65536):
        read, damaged = id_coder.decode_ids(id_coder.encode_ids(ids))
        assert (read == ids).all() and not damaged.any()
    ids = rng.integers(0, 65536, 9000)
    broken = bytearray(id_coder.encode_ids(ids))
    broken[-50] ^= 1  # in the last block, which leaves the others readable
    read, damaged = id_coder.decode_ids(bytes(broken))
    assert set(np.flatnonzero(damaged)) == set(range(8192, 9000)) and (read[:8192] == ids[:8192]).all()
    broken[200] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode_ids(bytes(broken))


def test_quality_statistics_and_base_rules(spark, corpus):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id BIGINT, quality INT")
    want = []
    for doc, text in _texts(corpus):
        words = re.findall(WORD, text)
        runs = Counter(zip(words, words[1:], words[2:]))
        marked = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        want.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                     len(marked), len(words) < 50 or 100 * len(marked) > 50 * len(words)))
    judged = quality.judge_quality(corpus, labels).collect()
    assert sorted(tuple(r)[:7] for r in judged) == sorted(want)
    assert not any(r.kept and r.base_failed for r in judged)


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(2)
    rows = rng.random((3000, 2))
    labels = (rows[:, 0] + 0.2 * np.sin(20 * rows[:, 1]) > 0.5).astype(float)
    trees = boosted_trees.fit_trees(rows[:2000], labels[:2000], [1, 0])
    assert ((trees.margins(rows[2000:]) > 0) == labels[2000:]).mean() > 0.93
    grid = np.c_[np.linspace(0, 1, 200), np.full(200, 0.3)]
    assert (np.diff(trees.margins(grid)) >= -1e-9).all()


def test_toxicity_on_held_out_and_gapped_insults(spark):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefghilmnorstu"), rng.integers(2, 9))) for _ in range(3000)]
    insults = ["blockhead", "nitwit", "dunderhead"]  # mild ones, made up for the test
    rows = []
    for i in range(600):
        text = list(rng.choice(words, 40))
        if i % 4 == 0:
            text[7], text[20] = rng.choice(insults, 2)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    machine = toxicity.train(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_texts(docs.where("doc_id >= 400"), machine).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95
    odd = [(1, "you b-l-o-c-k-h-e-a-d you nit.wit"), (2, "you n i t w i t and blockxhead"), (3, None), (4, "")]
    found = {r.doc_id: r.score for r in toxicity.score_texts(spark.createDataFrame(odd, "doc_id INT, text STRING"), machine).collect()}
    assert min(found[1], found[2]) > 0.5 > max(found[3], found[4])


@pytest.mark.parametrize("letters", ["абвгдежзиклмнопрсту", "αβγδεζηθικλμνξοπρστ", "ابتثجحخدذرزسشصضطظعغ", "가나다라마바사아자차카타파하거너더러머"])
def test_toxicity_tells_words_of_other_scripts_apart(spark, letters):
    rng = np.random.default_rng(9)
    words = ["".join(rng.choice(list(letters), rng.integers(2, 9))) for _ in range(3000)]
    insults = ["".join(rng.choice(list(letters), 6)) for _ in range(3)]  # meaningless words, labelled toxic for the test
    rows = []
    for i in range(600):
        text = list(rng.choice(words, 40))
        if i % 4 == 0:
            text[7], text[20] = rng.choice(insults, 2)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    machine = toxicity.train(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_texts(docs.where("doc_id >= 400"), machine).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95


def test_source_mix_reaches_targets(corpus):
    mixed = mixing.mix_sources(corpus, (1, 2, 3))
    rows = mixed.collect()
    assert len(rows) == corpus.count() and all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in rows)
    total = sum(r.size for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - total) < 1e-6 * total
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
    assert sorted(rows, key=repr) == sorted(mixing.mix_sources(corpus, (1, 2, 3)).collect(), key=repr)
    repeated = Counter(r.doc_id for r in mixing.repeat_documents(corpus, mixed).collect())
    assert repeated == +Counter({d: sum(r.copies for r in rows if r.doc_id == d) for d in {r.doc_id for r in rows}})


def test_water_fill_caps_and_shares_again():
    assert mixing.water_fill([10, 100, 100], [1, 1, 1], 3) == [30.0, 90.0, 90.0]
    assert mixing.water_fill([], [], 3) == []


def test_shards_split_only_where_needed(spark):
    rows = [(i, 10) for i in range(500)] + [(7, 10)] * 40 + [(900, 5000), (None, None)]
    docs = spark.createDataFrame(rows, "id BIGINT, n_bytes INT")
    shards = {}
    for r in sharding.assign_shards(docs, ["id"], "n_bytes", 200).collect():
        shards.setdefault(r.shard, []).append(r.n_bytes or 0)
    assert sum(map(len, shards.values())) == len(rows)
    assert all(sum(s) <= 200 or len([x for x in s if x]) == 1 for s in shards.values())
    parents = {}
    for name, sizes in shards.items():
        bits = name.split("+")[0]  # what follows "+" splits rows of one key
        for depth in range(len(bits)):
            parents[bits[:depth]] = parents.get(bits[:depth], 0) + sum(sizes)
    assert all(size > 200 for size in parents.values())
    assert sharding.assign_shards(docs.limit(0), ["id"], "n_bytes", 200).count() == 0


def test_word_ids_equal_whole_text_ids(tokenizer_file):
    rng = np.random.default_rng(8)
    parts = ["a", "Word", "é", "é", "ß", "İ", "Σ", "'s", "'", "'ve", ".", ",,", "-", "!?", "$$$", "<", "|>", "<|endoftext|>", "9", "٣", "北", "😀", "_",
             " ", "\n", " ", "‍", "\x1c", "×"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 30))) for _ in range(3000)]
    plain, words = Tokenizer.from_file(tokenizer_file), WordTokenizer(read_tokenizer(tokenizer_file))
    starts, ids = words.encode(pa.array(texts, pa.large_string()), 7)
    for i, text in enumerate(texts):
        assert ids[starts[i] : starts[i + 1]].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 7], repr(text)


def test_ids_of_a_task_share_a_segment(spark, tokenizer_file, tmp_path):
    rows = spark.range(4).selectExpr("1L AS doc_id", "repeat('a ', 700000) AS text")
    token_output.write_tokens(rows, read_tokenizer(tokenizer_file), 2, str(tmp_path / "ids"))
    segments = spark.read.parquet(str(tmp_path / "ids")).collect()
    assert [r.tokens for r in segments] == [4 * 700_001]
