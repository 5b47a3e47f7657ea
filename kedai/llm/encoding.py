"""Token ids of whole texts, with the work of repeated words done once per Python worker."""

from __future__ import annotations

import ctypes
import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Unicode white space. A byte-level tokenizer always cuts between a character outside this class and one inside
#: it, so the pieces between such cuts can be encoded one by one.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
#: How a byte-level tokenizer splits text into the words that it encodes one by one.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same class as Arrow spells it, and a character that marks cuts there.
_RE2_SPACE = re.sub(r"\\u([0-9a-f]{4})", r"\\x{\1}", _SPACE.replace(r"\x85\xa0", r"\x{85}\x{a0}"))
_MARK = "\x01"
#: A Latin letter and a punctuation mark after it. The tokenizer always cuts between the two.
_LETTER_END = r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}])([.,;:!?])"
#: Characters of a long text that are split into words at a time.
_STRETCH = 1 << 20


def stretches(text: str) -> Iterator[str]:
    """The text in parts of about a million characters, each starting where the tokenizer always cuts."""
    at = 0
    while len(text) - at > _STRETCH and (cut := CUT.search(text, at + _STRETCH)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes as they are, others from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenEncoder(dict):
    """Encodes texts with the tokenizers library; as a dict it maps pieces of text to their ids as bytes.

    Ids are little-endian unsigned 32-bit integers. Pieces are remembered: beyond ``most`` the older half is
    forgotten unless it was used again. A tokenizer of another kind than byte-level BPE without a normalizer encodes
    each text as a whole.
    """

    def __init__(self, definition: str, most: int = 250_000):
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most, self.older = Tokenizer.from_str(definition), most, {}
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.by_word = (splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space")
                        and splitter.get("use_regex", True) and not parts.get("normalizer")
                        and not any(t["lstrip"] or t["rstrip"] or re.search(f"[{_SPACE}]", t["content"])
                                    for t in parts["added_tokens"]))
        self.tokenize = self.tokenizer.model.tokenize
        self.translation = {b: c for b, c in _byte_letters().items() if chr(b) != c}
        self.space = self.translation[32]
        self.words = regex.compile(_WORDS).findall

    def _ids(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            letters = piece[1:] if piece[0] == " " else piece
            if letters.isalpha():
                if letters.isascii():
                    ids = self._spelled(piece if letters is piece else self.space + letters)
                else:
                    ids = self._word(piece)
            elif letters[:-1].isalpha() and letters[-1] in ".,;:!?":
                # The mark is a word of its own. Not remembered: word and mark are.
                return self[piece[:-1]] + self[piece[-1]]
            else:
                words = self.words(piece)
                ids = b"".join(map(self.__getitem__, words)) if len(words) > 1 else self._word(piece)
        if len(piece) <= 64:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            spelled = word.replace(" ", self.space)
        else:
            spelled = word.encode().decode("latin-1").translate(self.translation)
        return self._spelled(spelled)

    def _spelled(self, word: str) -> bytes:
        ids = [token.id for token in self.tokenize(word)]
        return _PACK[len(ids)](*ids) if len(ids) < len(_PACK) else _packed(ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for null or empty text."""
        if not text:
            return b""
        if not self.by_word or any(map(text.__contains__, self.special)):
            return self._ids(text)
        return b"".join([b"".join(map(self.__getitem__, _PIECE.findall(part))) for part in stretches(text)])


    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a string array, as :meth:`encode` gives them.

        Texts are cut before every space and line break, and between a word and its punctuation. Each different piece is
        looked up once; the ids of all places where it occurs are then copied together.
        """
        texts = pc.fill_null(texts, "")
        # In longer white space a cut could fall where the tokenizer has none; such texts are encoded one by one.
        alone = [re.escape(t) for t in self.special] + [f"[{_RE2_SPACE}][ \n](?:[{_RE2_SPACE}]|\\z)", _MARK]
        whole = (pc.or_(pc.match_substring_regex(texts, "|".join(alone)), pc.greater(pc.binary_length(texts), _STRETCH))
                 if self.by_word else pa.array([True] * len(texts)))
        marked = pc.if_else(whole, "", texts)
        for cut in " \n":
            marked = pc.replace_substring(marked, cut, _MARK + cut)
        marked = pc.replace_substring_regex(marked, _LETTER_END, rf"\1{_MARK}\2")
        pieces = pc.split_pattern(marked, _MARK)
        coded = pieces.flatten().dictionary_encode()
        # Through NumPy all pieces become Python strings at once; to_pylist makes an Arrow scalar of each first.
        known = [self[piece] if piece else b"" for piece in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
        sizes = np.fromiter(map(len, known), np.int32, len(known)) // 4
        ids, first = np.frombuffer(b"".join(known), "<u4"), np.cumsum(sizes, dtype=np.int32) - sizes
        place = coded.indices.to_numpy()
        own = sizes[place]
        ends = np.concatenate([[0], np.cumsum(own)])
        source = np.repeat(first[place] - ends[:-1].astype(np.int32), own)
        source += np.arange(len(source), dtype=np.int32)
        ids = ids[source]
        edges = ends[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()].tolist()
        for i, by_itself in enumerate(whole.to_pylist()):
            yield np.frombuffer(self.encode(texts[i].as_py()), "<u4") if by_itself else ids[edges[i]:edges[i + 1]]


def encoded(batches: Iterator[pa.RecordBatch], own: TokenEncoder, most_bytes: int = 1 << 20) -> Iterator[tuple[int | None, np.ndarray]]:
    """``doc_id`` and ids of every text in batches of the two columns, with bounded work space."""
    give_back_memory()
    for batch in batches:
        doc_ids, texts = batch.columns
        upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(texts):
            before = upto[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(upto, before + most_bytes, "right")))
            yield from zip(doc_ids[at:end].to_pylist(), own.encode_all(texts[at:end]), strict=True)
            at = end


#: Packs lists of up to 15 ids, by their length.
_PACK = [struct.Struct(f"<{n}I").pack for n in range(16)]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_ENCODERS: dict[int, TokenEncoder] = {}


def shared_tokenizer(spark: SparkSession, tokenizer_file: str | None = None):
    """The tokenizer's definition as a broadcast (a few MB, the size of its vocabulary file).

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``. The file is read
    on the Spark driver only, so executors need no copy of it.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(definition) -> TokenEncoder:
    """This Python worker's encoder for a broadcast definition; words learnt by earlier tasks stay known."""
    key = hash(definition.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TokenEncoder(definition.value)
    return _ENCODERS[key]


def give_back_memory() -> None:
    """Return to the system what a task has freed; Python workers wait for further tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def rows(batches: Iterator[pa.RecordBatch], step: int = 128) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples, turned into Python objects a few at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, step).columns), strict=True)
    if not isinstance(batches, list):
        give_back_memory()


class Output:
    """Collects rows and hands them out as Arrow batches of bounded size."""

    def __init__(self, schema: pa.Schema, most_rows: int = 20_000, most_bytes: int = 8 << 20):
        self.schema, self.most_rows, self.most_bytes = schema, most_rows, most_bytes
        self.rows: list[tuple] = []
        self.bytes = 0

    def add(self, row: tuple, size: int = 0) -> None:
        self.rows.append(row)
        self.bytes += size

    def full(self) -> bool:
        return len(self.rows) >= self.most_rows or self.bytes >= self.most_bytes

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else ([] for _ in self.schema)
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, self.schema, strict=True)], schema=self.schema)
        self.rows, self.bytes = [], 0
        return batch


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit) of every whole text; null and empty texts have no ids."""
    definition = shared_tokenizer(docs.sparkSession, tokenizer_file)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def encode(batches):
        own, out = encoder(definition), Output(schema)
        for doc_id, ids in encoded(batches, own):
            out.add((doc_id, ids.tobytes()), 4 * len(ids))
            if out.full():
                yield out.take()
        yield out.take()

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")
