"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: Words, or parts of words, remembered by each Python worker (about 50 bytes each).
CACHED_WORDS = 500_000
CHUNK_CHARS = 1 << 20
#: Characters of text whose new words are tokenized together.
GROUP_CHARS = 4 << 20
#: Stands between words that are tokenized together.
MARK = "~"
WORDS_AT_ONCE = 64
#: The library's results take much memory, so few runs are tokenized in one call.
RUNS_AT_ONCE = 32
#: The parts of a word that a tokenizer with this first step encodes apart.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPLIT = {"type": "Split", "pattern": {"Regex": PARTS}, "behavior": "Removed", "invert": True}
#: Words of Latin-1 characters, which every version of Unicode lowers and classes alike.
LATIN = r"^[!-~\x{A1}-\x{FF}]+$"


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def id_type(path: str, end_id: int = END_ID) -> str:
    """The narrowest numpy type, of two or four bytes, that holds all ids of a tokenizer and ``end_id``."""
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_file(path).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"


def _chunks(text: str) -> Iterator[str]:
    """The text cut at spaces into parts of about CHUNK_CHARS characters."""
    start = 0
    while len(text) - start > CHUNK_CHARS:
        end = text.find(" ", start + CHUNK_CHARS)
        if end < 0:
            break
        yield text[start:end]
        start = end + 1
    yield text[start:]


def _settings(step) -> dict:
    """The settings of one step of a tokenizer, without the whole vocabulary; a missing step has none."""
    return json.loads(step.__getstate__()) if step else {}


def _only_lowers(tokenizer) -> bool:
    """Whether a tokenizer does nothing to Latin-1 words but lower their case."""
    normalizer = _settings(tokenizer.normalizer)
    steps = normalizer.get("normalizers", [normalizer])
    blanks = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    return {"type": "Lowercase"} in steps and all(step in ({"type": "NFC"}, {"type": "Lowercase"}, blanks) for step in steps)


def _normalizer(tokenizer) -> Callable[[str], str]:
    """The tokenizer's normalizing of a text, in Python where it only lowers the case of Latin-1 letters."""
    normalize = tokenizer.normalizer.normalize_str
    if not _only_lowers(tokenizer):
        return normalize

    def lower(text: str) -> str:
        plain = text.isprintable() and "  " not in text and (text.isascii() or max(text) <= "\xff")
        return text.lower() if plain else normalize(text)

    return lower


def _run_encoder(tokenizer) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their ids, the same as the tokenizer gives.

    Normalizing inside the tokenizer keeps track of every character's place, which ids do
    not need. So texts are normalized first and then go through a tokenizer without that step.
    A text that may hold an added token, which can stand before or after normalizing, goes
    through the tokenizer as it is.
    """
    ids = lambda using, texts: [np.array(e.ids, "<u4") for e in using.encode_batch_fast(texts, add_special_tokens=False)]
    if tokenizer.normalizer is None:
        return lambda texts: ids(tokenizer, texts)
    normalize = _normalizer(tokenizer)
    contents = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    added = {*contents, *map(normalize, contents)}
    bare = type(tokenizer)(tokenizer.model)  # shares the vocabulary
    if tokenizer.pre_tokenizer:
        bare.pre_tokenizer = tokenizer.pre_tokenizer

    def encode(texts: list[str]) -> list[np.ndarray]:
        normal = [normalize(text) for text in texts]
        if any(token in text for text in (*texts, *normal) for token in added):
            return ids(tokenizer, texts)
        return ids(bare, normal)

    return encode


def _cutter(tokenizer) -> Callable[[pa.Array], pa.Array]:
    """A function that puts spaces between the parts of words which the tokenizer encodes apart.

    Words have many parts in common, such as those that differ by case or by a comma, so
    fewer are left to tokenize. Words with other than Latin letters and those that may
    hold an added token stay as they are.
    """
    cuts = _settings(tokenizer.pre_tokenizer)
    if not _only_lowers(tokenizer) or cuts.get("pretokenizers", [cuts])[0] != SPLIT:
        return lambda words: words
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def cut(words: pa.Array) -> pa.Array:
        latin = pc.match_substring_regex(words, LATIN)
        for token in added:
            latin = pc.and_not(latin, pc.match_substring(words, token, ignore_case=True))
        return pc.if_else(latin, pc.replace_substring_regex(pc.utf8_lower(words), PARTS, r"\0 "), words)

    return cut


def _word_ids(encode: Callable[[list[str]], list[np.ndarray]], words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words in another order, their ids one after another, and how many each word has.

    Words are tokenized in runs with a mark between them, which takes less time than one
    call each; those that hold the mark themselves are tokenized alone.
    """
    (mark,) = encode([MARK])[0]
    alone = [word for word in words if MARK in word]
    single = encode(alone)
    # ASCII words stand together, as runs of them are normalized faster.
    plain = sorted((word for word in words if MARK not in word), key=str.isascii)
    runs = [f" {MARK} ".join([*plain[at : at + WORDS_AT_ONCE], ""]) for at in range(0, len(plain), WORDS_AT_ONCE)]
    some = [ids for at in range(0, len(runs), RUNS_AT_ONCE) for ids in encode(runs[at : at + RUNS_AT_ONCE])]
    ids = np.concatenate([np.zeros(0, "<u4"), *some])
    ends = np.flatnonzero(ids == mark)
    if len(ends) != len(plain):
        raise ValueError(f"{len(plain)} words were tokenized as {len(ends)}")
    sizes = [*map(len, single), *(np.diff(ends, prepend=-1) - 1).tolist()]
    return [*alone, *plain], np.concatenate([*single, ids[ids != mark]]), np.array(sizes, np.int64)


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces between spaces of all texts, and where those of each text begin and end."""
    pieces = pc.split_pattern(texts, " ")
    return pieces.flatten().dictionary_encode(), pieces.offsets.to_numpy()


def _join(codes: np.ndarray, bounds: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of pieces one after another, and how many lie between each two bounds.

    ``data`` holds the ids of each different piece once, in ``sizes``; ``codes`` number the pieces.
    """
    counts = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    take = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], counts)
    return data[take], np.diff(ends[bounds])


def _groups(texts: Iterable[str | None]) -> Iterator[list[tuple[int, str]]]:
    """Numbered texts in chunks, gathered until they hold GROUP_CHARS characters."""
    group, chars = [], 0
    for number, text in enumerate(texts):
        for chunk in _chunks(text or ""):
            group.append((number, chunk))
            chars += len(chunk)
            if chars >= GROUP_CHARS:
                yield group
                group, chars = [], 0
    yield group


@cache
def encoder(path: str) -> Callable[[Iterable[str | None]], Iterator[bytes]]:
    """A function from texts to the ids of each as little-endian unsigned 32-bit integers.

    For tokenizers whose tokens never cross white space and do not depend on it: texts are
    split at spaces and line feeds, different words are cut into parts, and each different
    part is tokenized once and then remembered, which is several times faster than
    tokenizing whole texts. Once CACHED_WORDS are known, new ones, which are rare by then,
    are forgotten after use. A null text is empty.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    encode_runs, cut = _run_encoder(tokenizer), _cutter(tokenizer)
    # The known parts, their ids one after another and how many each has.
    known, known_ids, known_sizes = pa.array([""], pa.large_string()), np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def chunk_ids(chunks: list[str]) -> list[bytes]:
        nonlocal known, known_ids, known_sizes
        words, texts = _split(pa.array([chunk.replace("\n", " ") for chunk in chunks], pa.large_string()))
        parts, cuts = _split(cut(words.dictionary))
        found = pc.index_in(parts.dictionary, known)
        missing = parts.dictionary.filter(found.is_null())
        names, ids, sizes = _word_ids(encode_runs, missing.to_pylist())
        new = pa.array(names, known.type)
        places = found.fill_null(0).to_numpy().copy()
        places[found.is_null().to_numpy(zero_copy_only=False)] = pc.index_in(missing, new).to_numpy() + len(known)
        ids, sizes = np.concatenate([known_ids, ids]), np.concatenate([known_sizes, sizes])
        if len(known) <= CACHED_WORDS:
            known, known_ids, known_sizes = pa.concat_arrays([known, new]), ids, sizes
        ids, sizes = _join(places[parts.indices.to_numpy()], cuts, ids, sizes)
        ids, sizes = _join(words.indices.to_numpy(), texts, ids, sizes)
        ends = np.cumsum(sizes).tolist()
        return [ids[start:end].tobytes() for start, end in zip([0, *ends], ends)]

    def encode(texts: Iterable[str | None]) -> Iterator[bytes]:
        parts, current = [], 0
        for group in _groups(texts):
            encoded = chunk_ids([chunk for _, chunk in group])
            # Arrow would keep the memory freed by now. This can't wait for the last text: callers may stop there.
            pa.default_memory_pool().release_unused()
            for (number, _), ids in zip(group, encoded):
                if number != current:
                    yield b"".join(parts)
                    parts, current = [], number
                parts.append(ids)
        if parts:
            yield b"".join(parts)

    return encode
