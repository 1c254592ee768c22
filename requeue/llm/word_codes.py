"""Byte-pair encoding of texts through a lexicon automaton, and decoding.

White space never reaches a token of the supported vocabularies, so a text's ids are those of
its words in turn.  Frequent words are compiled once into a minimal acyclic transducer:
words share prefixes and suffixes, each step carries a number, and the sum of the numbers
along a word's path is its place in a table of id lists.  The file is memory-mapped by the
tasks.  A word that it lacks is merged pair by pair, exactly as the vocabulary ranks the
merges, so the lexicon changes the speed and never the ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import tempfile
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from requeue.llm.tables import keep, table, with_memory_returned

# White space as the tokenizer counts it: four separators that Python adds are ordinary characters.
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")
LEXICON_WORDS = 50_000
# Words whose ids a task remembers before it forgets the rare ones.
REMEMBERED_WORDS = 150_000
# Characters of text whose words are looked up together.
LOOKUP_CHARACTERS = 3_000_000
# Words whose ids are laid out together, after their lookup; this bounds what a task holds and hands over at once.
LAYOUT_WORDS = 100_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(shown)]
    return [chr(256 + hidden.index(b)) if b in set(hidden) else chr(b) for b in range(256)]


class Vocabulary:
    """A tokenizer file's vocabulary, split pattern and merges."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.model = Tokenizer.from_file(path).model
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        split = next(s for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        self.symbols = byte_symbols()
        self.merged: dict[str, bytes] = {}
        names = spec["model"]["vocab"] | self.special
        self.tokens = [""] * (max(names.values()) + 1)
        for token, number in names.items():
            self.tokens[number] = token

    def merge(self, token: str) -> bytes:
        """Ids of one pre-token as 32-bit numbers, its bytes merged pair by pair in the order of the vocabulary."""
        if (merged := self.merged.get(token)) is None:
            shown = token if token.isascii() and token.isprintable() else "".join([self.symbols[b] for b in token.encode()])
            merged = self.merged[token] = array("i", [part.id for part in self.model.tokenize(shown)]).tobytes()
        return merged

    def encode_word(self, word: str) -> bytes:
        """Ids of a stretch without white space as 32-bit numbers; special tokens are found in it as written."""
        if word.isascii() and word.isalpha():  # letters alone are never split
            return self.merge(word if word.islower() else word.lower())
        ids = []
        for part in self.special_split.split(word) if "<" in word else [word]:
            if part in self.special:
                ids.append(array("i", [self.special[part]]).tobytes())
                continue
            if part.isascii():
                plain = part.lower()
            else:
                # Lower case letter by letter: a capital sigma has one lower form wherever it stands.
                plain = unicodedata.normalize("NFC", part)
                plain = plain.lower() if "Σ" not in plain else "".join(map(str.lower, plain))
            ids += map(self.merge, self.split.findall(plain))
        return b"".join(ids)


class Transducer:
    """Word to id list through one flat array of 32-bit numbers, which may be memory-mapped.

    The array holds five lengths and five parts: the steps' keys (state * 256 + byte, in order),
    their target states, their numbers, the final states, then the id lists behind their offsets.
    """

    def __init__(self, flat: np.ndarray) -> None:
        sizes = flat[:5].tolist()
        parts = np.split(flat[5:], np.cumsum(sizes)[:-1])
        self.keys, self.targets, self.numbers, self.final, self.lists = parts
        self.words = int(self.lists[0])
        self.ends, self.ids = self.lists[1 : 2 + self.words], memoryview(self.lists[2 + self.words :]).cast("B")

    @staticmethod
    def compile(entries: dict[bytes, list[int]]) -> np.ndarray:
        """The array for these words; none may be empty."""
        known: dict[tuple, int] = {}
        states: list[tuple[bool, list[tuple[int, int]]]] = []

        def settle(node: list) -> int:
            """The number of an equal state built before, or of this one."""
            signature = (node[0], tuple(node[1]))
            if signature not in known:
                known[signature] = len(states)
                states.append((node[0], list(node[1])))
            return known[signature]

        path, last = [[False, []]], b""
        order = sorted(entries)
        for word in [*order, b""]:
            shared = len(os.path.commonprefix([word, last]))
            while len(path) > shared + 1:
                done = settle(path.pop())
                path[-1][1].append((last[len(path) - 1], done))
            path += [[False, []] for _ in word[shared:]]
            if word:
                path[-1][0] = True
            last = word
        start = settle(path[0])
        count = [0] * len(states)
        keys, targets, numbers = [], [], []
        for state, (final, steps) in enumerate(states):  # a state's targets come before it
            count[state] = int(final)
            for byte, target in steps:
                # The start state takes the first place, so that reading begins at 0.
                keys.append(((0 if state == start else state + 1) << 8) | byte)
                targets.append(target + 1)
                numbers.append(count[state])
                count[state] += count[target]
        by_key = np.argsort(np.array(keys, np.int64))
        final = np.array([0] + [int(f) for f, _ in states], np.int32)
        ends = np.cumsum([0] + [len(entries[word]) for word in order])
        lists = np.concatenate([[len(order)], ends, *(entries[word] for word in order)]).astype(np.int32)
        parts = [np.array(x, np.int32)[by_key] for x in (keys, targets, numbers)] + [final, lists]
        return np.concatenate([np.array([len(x) for x in parts], np.int32), *parts]).astype(np.int32)

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the lexicon or -1; all words move one byte at a time together."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(length) - length
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        state, place = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        going, depth = np.flatnonzero(length > 0), 0
        place[length == 0] = -1
        while len(going) and len(self.keys):
            key = state[going] * 256 + text[start[going] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            place[going[~found]] = -1
            going, at = going[found], at[found]
            place[going] += self.numbers[at]
            state[going] = self.targets[at]
            depth += 1
            going = going[length[going] > depth]
        if not len(self.keys):
            place[:] = -1
        place[(place >= 0) & (self.final[state] == 0)] = -1
        return place

    def codes(self, places: np.ndarray) -> list[bytes]:
        """The ids behind each place as 32-bit numbers; nothing for a place of -1."""
        known = places >= 0
        starts = np.where(known, self.ends[places], 0) * 4
        ends = np.where(known, self.ends[np.minimum(places + 1, self.words)], 0) * 4
        return [bytes(self.ids[start:end]) for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]


def word_lists(texts: pa.Array) -> pa.ListArray:
    """The words of each text, which may hold empty ones."""
    if pc.any(pc.match_substring_regex(texts, "[\x1c-\x1f]")).as_py():
        # Arrow breaks at these signs, which are no white space to the tokenizer.
        return pa.array([_SPACES.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))
    return pc.utf8_split_whitespace(texts)


class Encoder:
    """Ids of texts; remembers the words that it has met."""

    def __init__(self, vocabulary: Vocabulary, lexicon: np.ndarray) -> None:
        self.vocabulary, self.lexicon = vocabulary, Transducer(lexicon)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> np.ndarray:
        """Find the ids of new words; return which of all were known."""
        met = np.fromiter(map(self.known.__contains__, words), bool, len(words))
        new = [words[i] for i in np.flatnonzero(~met).tolist()]
        if self.lexicon.words:
            codes = self.lexicon.codes(self.lexicon.find([word.encode() for word in new]))
        else:
            codes = [b""] * len(new)
        encode_word = self.vocabulary.encode_word
        for word, ids in zip(new, codes, strict=True):
            self.known[word] = ids or encode_word(word)
        return met

    def _forget(self, words: list[str], again: np.ndarray) -> None:
        """Once too many words are known, keep only those of the last texts that had come before or came ``again`` in them."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {words[i]: self.known[words[i]] for i in np.flatnonzero(again).tolist()}
            self.vocabulary.merged.clear()

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of all texts in turn, some hundred texts at a time; none for a null or empty one."""
        texts = pc.fill_null(texts, "")
        share = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False)) // LOOKUP_CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield from self._encode(texts.slice(start, end - start))

    def _encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        lists = word_lists(texts)
        offsets, coded = lists.offsets.to_numpy(), lists.values.dictionary_encode()
        del lists
        words = coded.dictionary.to_pylist()
        met = self._learn(words)
        rows = list(map(self.known.__getitem__, words))
        ids, length = np.frombuffer(b"".join(rows), np.int32), np.fromiter(map(len, rows), np.int64, len(rows)) // 4
        used = coded.indices.to_numpy()
        self._forget(words, met | (np.bincount(used, minlength=len(words)) > 1))
        del words, rows
        firsts = np.cumsum(length) - length
        share = offsets[1:] // LAYOUT_WORDS
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(offsets) - 1]
        for start, end in pairwise(cuts):
            # Each word in the texts takes its stretch of ids: its start, less the ids before it, plus the place.
            own = used[offsets[start] : offsets[end]]
            counts = length[own]
            ends = np.concatenate([[0], np.cumsum(counts)])
            places = np.repeat(firsts[own] - ends[:-1], counts) + np.arange(ends[-1])
            rows_end = ends[offsets[start : end + 1] - offsets[start]].astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(rows_end), pa.array(ids[places]))


def task_encoder(vocabulary_file: str, lexicon_file: str) -> Encoder:
    """An encoder for two files that Spark has sent to every executor; it ends with its task."""
    lexicon = np.load(SparkFiles.get(lexicon_file), mmap_mode="r")
    return Encoder(Vocabulary(SparkFiles.get(vocabulary_file)), lexicon)


def _frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words in each batch of texts."""
    for batch in batches:
        counts = word_lists(pc.fill_null(batch.column(0), "")).values.value_counts()
        yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], names=["word", "n"])


def default_vocabulary() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def send_vocabulary(
    spark: SparkSession, vocabulary_path: str, frequent: Iterable[str] = ()
) -> tuple[str, str]:
    """Compile these words and hand vocabulary and lexicon to all executors; return the files' names.

    Spark's own file service copies them from the driver to every executor, also to one that
    joins later.
    """
    vocabulary = Vocabulary(vocabulary_path)
    entries = {word.encode(): np.frombuffer(ids, np.int32) for word in frequent if (ids := vocabulary.encode_word(word))}
    file = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"{os.urandom(8).hex()}.npy")
    np.save(file, Transducer.compile(entries))
    spark.sparkContext.addFile(file)
    spark.sparkContext.addFile(vocabulary_path)
    return os.path.basename(vocabulary_path), os.path.basename(file)


def frequent_words(texts: DataFrame, words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of a frame's one text column, at most ``words`` of them.

    Counts cover every word of every text, so they don't depend on how the texts are split.
    """
    counted = texts.mapInArrow(_frequent, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Sorted across tasks and stored first: otherwise each task would send the driver as many words as are wanted.
    return [row.word for row in keep(counted.orderBy(F.desc("n"), "word")).take(words)]


def encode(text: Column, files: tuple[str, str]) -> Column:
    """Token ids of a text column as array<int>; a null or empty text gives an empty array."""

    @arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = task_encoder(*files)
        for batch in with_memory_returned(texts):
            yield pa.concat_arrays(encoder.encode(batch))

    return ids(text)


def decode(ids: Column, files: tuple[str, str]) -> Column:
    """The tokens of an id array joined by a space, as the vocabulary's library decodes them."""

    @arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        name = task_encoder(*files).vocabulary.tokens.__getitem__
        for batch in batches:
            yield pa.array([" ".join(map(name, row.values.to_numpy().tolist())) if row.is_valid else None for row in batch], pa.string())

    return text(ids)


def digests(text: Column, files: tuple[str, str]) -> Column:
    """struct(n_tokens, ids_sha256, decoded_sha256) of a text column.

    The hashes are those of the decimal ids, joined by a space, and of the text decoded from
    them.  One worker encodes, decodes and hashes some thousand texts at a time, so the ids
    never leave it.
    """

    @arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = task_encoder(*files)
        tokens = encoder.vocabulary.tokens
        numbers = [str(number) for number in range(len(tokens))]
        joined_hash = lambda names, ids: hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest()
        for batch in with_memory_returned(batches):
            for coded in encoder.encode(batch):
                ids, ends = coded.values.to_numpy(), coded.offsets.to_numpy().tolist()
                rows = []
                for start, end in pairwise(ends):
                    row = ids[start:end].tolist()
                    rows.append((end - start, joined_hash(numbers, row), joined_hash(tokens, row)))
                columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
                yield pa.StructArray.from_arrays(columns, names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    files = send_vocabulary(spark, default_vocabulary(), frequent_words(docs.select("text")))
    return docs.select("doc_id", digests(F.col("text"), files).alias("digest")).select("doc_id", "digest.*")
