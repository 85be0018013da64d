"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them again.

The encoding of a text is its segmentation with the highest sum of piece scores. Most texts
are encoded by one task. A giant text is cut into chunks of fixed length: each yields a
matrix of best scores between the states at its two ends, where a state says how far a piece
reaches over the boundary. Matrices combine associatively (maximum of sums), which fixes the
states of the best segmentation at all boundaries; then every chunk finds its own pieces.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from vaultforge.llm.texts import map_texts

SPACE = "▁"  # stands for a space in pieces
CHUNK = 1 << 16  # characters; longer texts are cut
TOGETHER = 1 << 20  # characters of text that are looked at together
REMEMBERED = 100_000  # distinct words whose pieces a task keeps at hand
RANK_SHIFT = 100.0  # added to ranks, as the commonest pieces differ less than Zipf's law says
WORDS = re.compile(" *[^ \n]+| +|\n")
IDS = T.ArrayType(T.IntegerType())


class Vocabulary:
    """Pieces and scores of a SentencePiece model with byte pieces and no normalization.

    The scores of a unigram model are the logarithms of its pieces' probabilities. A model
    of merges has ranks instead; by Zipf's law they stand for such logarithms.
    """

    def __init__(self, model: bytes, scores: np.ndarray | None = None):
        """``scores`` replaces those of the model, one for each id."""
        self.model, self.given, proto = model, scores, ModelProto()
        proto.ParseFromString(model)
        spec, kinds = proto.normalizer_spec, ModelProto.SentencePiece
        ranked = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("only models that leave the text as it is are supported")
        self.pieces: dict[str, tuple[int, float] | None] = {}
        self.bytes, self.surface = [0] * 256, []
        for i, p in enumerate(proto.pieces):
            self.surface.append(p.piece.replace(SPACE, " ").encode())
            if p.type == kinds.BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == kinds.NORMAL:
                if scores is not None:
                    p.score = scores[i]
                elif ranked:
                    p.score = -math.log(RANK_SHIFT - p.score)
                self.pieces[p.piece.replace(SPACE, " ")] = i, p.score
            else:
                self.surface[i] = b""
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        spec.add_dummy_prefix = False
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.unknown = min(score for _, score in self.pieces.values()) - 10
        self.longest = max(map(len, self.pieces))
        if any(re.search("[^ ] |\n", p) for p in self.pieces):
            raise ValueError("pieces must not reach over the end of a word")
        for piece in list(self.pieces):  # None: no piece, but some piece goes on
            for end in range(1, len(piece)):
                self.pieces.setdefault(piece[:end], None)
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return Vocabulary, (self.model, self.given)

    def scores(self, text: str, start: int, until: int) -> tuple[list[float], list[int]]:
        """The best score from ``start`` to each position, over pieces that begin before
        ``until``, and where the last piece of each best segmentation begins."""
        score, back = [-np.inf] * (len(text) + 1), [0] * (len(text) + 1)
        score[start] = 0.0
        get, missing = self.pieces.get, ()
        for i in range(start, until):
            so_far = score[i]
            if so_far == -np.inf:
                continue
            single = False
            for end in range(i + 1, min(len(text), i + self.longest) + 1):
                piece = get(text[i:end], missing)
                if piece == missing:
                    break
                if piece:
                    single |= end == i + 1
                    if so_far + piece[1] > score[end]:
                        score[end], back[end] = so_far + piece[1], i
            if not single and so_far + self.unknown > score[i + 1]:
                score[i + 1], back[i + 1] = so_far + self.unknown, i
        return score, back

    def word(self, text: str) -> list[int]:
        """The ids of a word's pieces, for words that the library can't tell from others."""
        _, back = self.scores(text, 0, len(text))
        ids, end = [], len(text)
        while end:
            start = back[end]
            piece = self.pieces.get(text[start:end])
            ids += [piece[0]] if piece else [self.bytes[b] for b in reversed(text[start:end].encode())]
            end = start
        return ids[::-1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts, or of parts that start and end between two pieces. No piece
        reaches over the end of a word or holds a line end, so each distinct word is looked
        at once, by the library's own search for the best segmentation."""
        found, known, ends = [], self.known, accumulate(map(len, texts))
        for _, run in groupby(zip(ends, texts), lambda x: x[0] // TOGETHER):
            words = [WORDS.findall(text) for _, text in run]
            if len(known) > REMEMBERED:
                known.clear()
            new = list(set().union(*words).difference(known))
            for word, ids in zip(new, self.library.encode(new, num_threads=1)):
                known[word] = array("i", self.word(word) if SPACE in word else ids).tobytes()
            found += [np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for w in words]
        return found

    def transfer(self, text: str, length: int) -> np.ndarray:
        """Best scores through the first ``length`` characters of ``text``: the row says how
        many of them belong to a piece from before, the column how far the last piece
        reaches beyond. Whole words between the first and the last break would add the same
        to every score and are left out."""
        matrix = np.full((self.longest, self.longest), -np.inf)
        breaks = [m.start() + 1 for m in re.finditer("[^ ] |\n.", text[:length], re.S)]
        breaks = [b for b in breaks if b >= self.longest]
        tail = np.full(self.longest, -np.inf)
        if breaks:
            ends = self.scores(text, breaks[-1], length)[0][length : length + self.longest]
            tail[: len(ends)] = ends
        for state in range(min(self.longest, length)):
            if breaks:
                matrix[state] = self.scores(text[: breaks[0]], state, breaks[0])[0][-1] + tail
            else:
                ends = self.scores(text, state, length)[0][length : length + self.longest]
                matrix[state, : len(ends)] = ends
        for state in range(length, self.longest):  # a piece that covers the whole chunk
            matrix[state, state - length] = 0.0
        return matrix


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The transfer matrix of two neighbouring chunks together."""
    return (first[:, :, None] + second).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """How far a piece reaches over the start of each chunk, and over the end of the last,
    in the best segmentation of the whole text."""
    before = [np.where(np.arange(len(matrices[0])) == 0, 0.0, -np.inf)]
    before += [m[0] for m in accumulate(matrices, combined)]
    states = [0]
    for scores, matrix in zip(reversed(before[:-1]), reversed(matrices)):
        states.append(int(np.argmax(scores + matrix[:, states[-1]])))
    return states[::-1]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file."""
    return Vocabulary(SentencePieceProcessor(model_file=path).serialized_model_proto())


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _chunks(long: DataFrame, vocabulary: Vocabulary, chunk: int) -> DataFrame:
    """Cut texts into rows of ``chunk`` characters and as many more as a piece may reach over."""
    reach = vocabulary.longest - 1

    def cut(texts):
        lines = [" " + t.decode() for t in texts]
        return [[[x[i : i + chunk + reach] for i in range(0, len(x), chunk)] for x in lines]]

    field = T.StructField("parts", T.ArrayType(T.StringType()))
    parts = map_texts(long, [field], cut, keep=["row_key"])
    return parts.select("row_key", F.posexplode("parts").alias("number", "text")).repartition("row_key", "number")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", key: str = "doc_id", chunk: int = CHUNK
) -> DataFrame:
    """The column ``key`` of each document with ``text_key``, the hash of its text, and
    ``ids``, the ids of its pieces.

    ``decode`` gives back exactly the text. Characters outside the vocabulary become byte
    pieces. Null texts have null ids, empty ones a single piece for the space that every text
    starts with. Repeated rows are encoded alike and all returned.
    """
    rows = docs.select(F.col(key), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    long = F.coalesce(F.char_length("text") > chunk, F.lit(False))

    def whole(texts):
        ids = iter(vocabulary.encode([" " + t.decode() for t in texts if t is not None]))
        return [[None if t is None else next(ids) for t in texts]]

    short = map_texts(rows.filter(~long), [T.StructField("ids", IDS)], whole, keep=[key, "text_key"])

    # Giant texts, each distinct one once.
    giant = rows.filter(long).select(F.col("text_key").alias("row_key"), "text").dropDuplicates(["row_key"])
    parts = _chunks(giant, vocabulary, chunk)

    def matrices(texts):
        return [[vocabulary.transfer(t.decode(), min(chunk, len(t.decode()))).ravel() for t in texts]]

    def states(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        size = vocabulary.longest
        found = boundary_states([np.array(m).reshape(size, size) for m in rows.column("matrix").to_pylist()])
        sides = {"start": pa.array(found[:-1], pa.int32()), "over": pa.array(found[1:], pa.int32())}
        return pa.table({"row_key": rows.column("row_key"), "number": rows.column("number"), **sides})

    field = T.StructField("matrix", T.ArrayType(T.DoubleType()))
    edges = (
        map_texts(parts, [field], matrices, keep=["row_key", "number"])
        .groupBy("row_key")
        .applyInArrow(states, "row_key long, number int, start int, over int")
    )
    length = F.least(F.char_length("text"), F.lit(chunk)) - F.col("start") + F.col("over")
    own = parts.join(edges, ["row_key", "number"]).select(
        "row_key", "number", F.substring("text", F.col("start") + 1, length).alias("text")
    )

    def part(texts):
        return [vocabulary.encode([t.decode() for t in texts])]

    pieces = map_texts(own, [T.StructField("ids", IDS)], part, keep=["row_key", "number"])
    joined = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("number", "ids"))), lambda x: x["ids"]))
    giant_ids = pieces.groupBy("row_key").agg(joined.alias("ids"))
    named = rows.filter(long).select(key, "text_key").join(giant_ids, F.col("text_key") == F.col("row_key"))
    return short.union(named.select(key, "text_key", "ids"))


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for (null for null ids), to all columns."""
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField("decoded", T.StringType())])

    def run(batches):
        surface = vocabulary.surface.__getitem__
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            texts = []
            for row in column:
                values = row.values
                text = None if values is None else b"".join(map(surface, values.to_numpy(zero_copy_only=False).tolist()))
                texts.append(text and text[1:].decode("utf-8", "replace"))
            columns = [*batch.columns, pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return encoded.select(*kept).mapInArrow(run, schema)
