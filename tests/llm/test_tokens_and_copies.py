"""Token files, packing, repeats, archives and near duplicates: round trips and brute force."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakeworks.llm import archives, hashing, near_duplicates, packing, repeats, token_files, tokens
from lakeworks.llm.tokens import encoder, word_tokenizer
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    return {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for i, text in texts.items()}


@pytest.mark.parametrize("text", ["~", "a~b ~ c~ ~~", " x  y\n\nz ", "don't 4.5 É İx", "tab\there\r\nend", "", " ".join(f"w{i}ord" for i in range(700)), "End. END., (end) end's. É. e\u0301, A\u0301! 3. x., İ. ǅ: ß?"])
def test_words_tokenized_in_runs_match_whole_texts(text):
    expected = Tokenizer.from_file(word_tokenizer()).encode(text, add_special_tokens=False).ids
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(word_tokenizer())([text, None, text])] == [expected, [], expected]


def test_runs_are_normalized_apart_from_their_tokens():
    tokenizer = Tokenizer.from_file(word_tokenizer())
    # Made-up texts: plain ones, and some with a special token, also in capitals, which is none.
    texts = ["Plain ASCII Words", "two  blanks\tTab", "e\u0301 É İ ΣΑΣ", "x<|endoftext|>y", "x<|ENDOFTEXT|>y"]
    for some in ([text] for text in texts):
        assert [ids.tolist() for ids in tokens._run_encoder(tokenizer)(some)] == [tokenizer.encode(some[0], add_special_tokens=False).ids]
        assert tokens._normalizer(tokenizer)(some[0]) == tokenizer.normalizer.normalize_str(some[0])


def test_tokens_in_small_groups_and_a_full_memory(monkeypatch):
    monkeypatch.setattr(tokens, "GROUP_CHARS", 50)
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 20)
    monkeypatch.setattr(tokens, "CACHED_WORDS", 5)
    texts = [sentence(i, n) for i, n in enumerate([0, 3, 40, 1, 0, 7])]
    expected = [e.ids for e in Tokenizer.from_file(word_tokenizer()).encode_batch(texts, add_special_tokens=False)]
    encode = encoder.__wrapped__(word_tokenizer())
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == expected


def test_unused_memory_is_given_back_before_the_last_text(monkeypatch):
    released = []
    pool = SimpleNamespace(release_unused=lambda: released.append(True))
    monkeypatch.setattr(tokens.pa, "default_memory_pool", lambda: pool)
    # A caller that knows the number of texts never asks for more.
    assert next(encoder.__wrapped__(word_tokenizer())(["some words"]))
    assert released


def test_a_tokenizer_is_loaded_once(monkeypatch):
    loaded, whole = [], Tokenizer.from_file(word_tokenizer())
    copy = SimpleNamespace(from_file=lambda path: loaded.append(path) or whole)
    monkeypatch.setattr("tokenizers.Tokenizer", copy)
    monkeypatch.setattr(tokens.json, "loads", lambda text, loads=tokens.json.loads: loaded.append(len(text) > 10_000) or loads(text))
    encoder.__wrapped__(word_tokenizer())
    assert loaded[0] == word_tokenizer() and not any(loaded[1:])


def test_words_that_differ_by_case_or_marks_are_tokenized_once(monkeypatch):
    seen, word_ids = [], tokens._word_ids
    monkeypatch.setattr(tokens, "_word_ids", lambda encode, words: seen.extend(words) or word_ids(encode, words))
    text = "Letter letter, LETTER! (letter) letter's Été été... \u0130x"
    (ids,) = encoder.__wrapped__(word_tokenizer())([text])
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(word_tokenizer()).encode(text, add_special_tokens=False).ids
    assert sorted(seen) == sorted(["letter", ",", "!", "(", ")", "'s", "été", "...", "\u0130x"])


def test_every_latin_character_is_cut_and_lowered_as_in_whole_texts():
    letters = [chr(code) for code in range(1, 0x180)]
    # Made-up words, some with a special token in them, which must stay whole.
    texts = [f"a{x}B {x}{x}1 '{x}S {x}\u0301" for x in letters] + ["It'SAT we'LL 'tis x<|endoftext|>Y", "X<|ENDOFTEXT|>y"]
    expected = [e.ids for e in Tokenizer.from_file(word_tokenizer()).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.__wrapped__(word_tokenizer())(texts)] == expected


def test_documents_packed_together_match_those_packed_alone():
    parts = [np.array(ids, np.uint32) for ids in ([7], [], [300, 1, 70000, 2**25, 5], [1, 2, 3, 4], [])]
    sizes = np.array([len(ids) for ids in parts])
    control, data = (packed.to_pylist() for packed in token_files._pack_all(np.concatenate(parts), sizes))
    assert list(zip(control, data)) == [token_files.pack_ids(ids) for ids in parts]
    assert token_files._unpack_all(b"".join(control), b"".join(data), sizes).tolist() == np.concatenate(parts).tolist()


def test_packed_integers_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    for size in range(len(numbers) + 1):
        control, data = token_files.pack_ids(numbers[:size])
        assert token_files.unpack_ids(control, data, size).tolist() == numbers[:size].tolist()


def test_token_files_round_trip(spark, docs, ids, tmp_path):
    token_files.write_token_files(docs, str(tmp_path), word_tokenizer())
    got = token_files.with_starts(token_files.read_token_files(spark, str(tmp_path))).collect()
    start = 0
    for row in sorted(got, key=lambda r: r.doc_id):
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.start) == (ids[row.doc_id], start)
        start += row.n_tokens


def test_packing_is_gapless_and_whole(docs, ids, no_docs):
    rows = packing.pack_documents(docs, word_tokenizer(), capacity=512, with_ids=True).collect()
    for doc, expected in ids.items():
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == expected
    filled = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 512
    assert packing.pack_documents(no_docs, word_tokenizer()).count() == 0


def test_pieces_are_passed_on_few_documents_at_a_time(monkeypatch):
    monkeypatch.setattr(packing, "DOCS_AT_ONCE", 3)
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(7)], "text": [sentence(i, i) for i in range(7)]})
    found = [out["doc_id"].to_pylist() for out in packing._cut(word_tokenizer(), 4096, 1, True)(iter([batch, batch[:0]]))]
    assert found == [[0, 1, 2], [3, 4, 5], [6]]


def test_shingle_sets_are_passed_on_few_documents_at_a_time(monkeypatch):
    monkeypatch.setattr(near_duplicates, "ROWS_AT_ONCE", 3)
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(7)], "text": [None, *(sentence(i, i) for i in range(1, 7))]})
    for task in (near_duplicates._sign(5), near_duplicates._shingle_sets(5)):
        assert [out["doc_id"].to_pylist() for out in task(iter([batch, batch[:0]]))] == [[0, 1, 2], [3, 4, 5], [6]]


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(f"Word{i}" for i in range(500))
    expected = hashing.word_hashes(text).tolist()
    monkeypatch.setattr(hashing, "WORD_BLOCK_BYTES", 16)
    assert hashing.word_hashes(text).tolist() == expected


def test_plan_fills_gaps_exactly():
    counts = np.zeros(101, np.int64)
    counts[[100, 60, 40, 50, 30, 20, 7]] = [2, 3, 3, 4, 5, 5, 20]
    plan = packing.plan_sequences(counts)
    total = int((counts * np.arange(101)).sum())
    assert plan["sequence"].max() + 1 <= -(-total // 100) + 2


def test_repeated_strings_are_removed(spark, no_docs):
    rng = np.random.default_rng(3)
    letters = lambda n: "".join(rng.choice(list("abcdefgé "), n))
    shared = letters(900)
    rows = [(1, letters(300) + shared + letters(50)), (2, shared[:450] + letters(500) + shared[500:]), (3, shared), (4, shared)]
    rows += [(5, "ab" * 300), (6, letters(399)), (7, None), (8, letters(2000))]
    data = {i: (text or "").encode() for i, text in rows}
    windows = Counter(b[i : i + 400] for b in data.values() for i in range(len(b) - 399))
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row in got:
        b = data[row.doc_id]
        gone = {i + k for i in range(len(b) - 399) if windows[b[i : i + 400]] > 1 for k in range(400)}
        kept = bytes(c for i, c in enumerate(b) if i not in gone)
        assert (row.n_removed, row.kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())
    assert len(got) == len(rows) and repeats.without_repeats(no_docs).count() == 0


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "BATCH_BYTES", 1000)
    big = "é<p>" * 700_000
    rows = [(3, "http://a/ü b", big), (1, None, big), (2, "http://b", "same"), (4, "http://c", "same"), (5, "http://d", None)]
    folder = f"file://{tmp_path}/warc"
    written = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    chunks = archives.read_archives(written, folder).collect()
    payload = {i: b"".join(r.data for r in sorted(chunks, key=lambda r: r.chunk) if r.page_id == i and r.data) for i in range(1, 6)}
    assert payload == {1: big.encode(), 2: b"same", 3: b"", 4: b"same", 5: b""}
    ends = {r.page_id: (r.record_type, r.refers_to, r.n_bytes, r.digest) for r in chunks if r["last"]}
    assert ends[3] == ("revisit", 1, len(big.encode()), hashlib.sha256(big.encode()).hexdigest())
    assert all(ends[i][:2] == ("response", None) for i in (1, 2, 4, 5))


def test_archives_of_repeated_and_unnamed_pages(spark, tmp_path):
    rows = [(1, "http://a", "<p>one</p>")] * 2 + [(1, "http://a", "<p>"), (None, "http://b", "lost"), (2, None, "two")]
    folder = f"file://{tmp_path}/warc"
    written = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    assert {(r.page_id, bytes(r.data)) for r in archives.read_archives(written, folder).collect()} == {(1, b"<p>one</p>"), (2, b"two")}


def test_only_documents_outside_the_largest_group_are_compared_with_all(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 10)
    members = [(i, 7, 0) for i in range(400)] + [(1000 + i, 7, 1000 + i) for i in range(2)] + [(i, 8, 0) for i in range(300)]
    rows = near_duplicates._tiles(spark.createDataFrame(members, "doc_id long, bucket long, component long")).collect()
    tiles = {}
    for row in rows:
        tiles.setdefault((row.low, row.high), set()).add(row.doc_id)
    assert {r.bucket for r in rows} == {7} and len(rows) <= 400 + 2 * 41
    assert all(sum({1000, i} <= ids for ids in tiles.values()) == 1 for i in range(400))
    assert any({1000, 1001} <= ids for (low, high), ids in tiles.items() if low == high)


def test_near_duplicates_match_all_pairs(docs, texts, no_docs):
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_null_and_repeated_ids_when_near_duplicates_go(spark):
    base, other = sentence(1, 120), sentence(2, 120)
    rows = [(None, base), (None, other), (1, base), (1, base), (2, base + " tail"), (3, other), (3, other + " tail"), (4, None), (4, None)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, base), (None, other), (1, base), (3, other + " tail"), (4, None)])


def test_checksums_take_no_second_python_pass(spark, capsys):
    ids = np.arange(5, dtype="<u4").tobytes()
    checked = token_files.with_checksums(spark.createDataFrame([(1, ids), (2, b"")], "doc_id long, ids binary"))
    checked.explain()
    assert "EvalPython" not in capsys.readouterr().out
    assert [r.ids_crc32 for r in checked.orderBy("doc_id").collect()] == [zlib.crc32(ids), 0]
