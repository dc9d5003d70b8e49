"""Exact token counts of texts of any length.

Short texts are encoded whole.  A huge one is encoded in overlapping chunks
with offsets, which bounds memory, and spliced where both encodings must agree:
between two characters that no vocabulary piece holds side by side.  A
byte-pair encoder only ever joins characters into vocabulary pieces, so no
merge crosses such a place and what follows it does not depend on what precedes
it.  Where an overlap has no such place it is widened, up to the whole text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from regtriage.workers import ship_package

CHUNK = 1 << 15  # characters encoded at once
OVERLAP = 1 << 8  # characters that two chunks share at first
GROUP = 256  # short texts handed to the encoder together


class PieceEncoder:
    """A sentencepiece model whose normaliser keeps the text as it is, but for the space mark."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        probe = " ﬁ  ½\ta "
        if self.model.normalize(probe).lstrip("▁") != probe.lstrip().replace(" ", "▁"):
            raise ValueError("texts can be spliced only for models that do not normalise them")
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.joined = {p[k : k + 2] for p in pieces for k in range(len(p) - 1)}

    def _last_stable(self, text: str, low: int, high: int) -> int | None:
        """The last place in [low, high) that no merge can cross."""
        for at in range(high - 1, max(low, 1) - 1, -1):
            if text[at - 1 : at + 1].replace(" ", "▁") not in self.joined:
                return at
        return None

    def encode_long(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
        """The same ids as encoding the whole text at once."""
        ids: list[int] = []
        start = done = 0  # where this chunk begins; up to where the ids are final
        size, shared = chunk, overlap
        while True:
            end = min(len(text), start + size)
            found = self.model.encode(text[start:end], return_type="offset_mapping")
            places = [(begin + start, i) for (begin, _), i in zip(found["offsets"], found["ids"])]
            if done and not any(begin == done for begin, _ in places):
                start, size = max(0, done - 2 * (done - start)), 2 * size  # the encodings are not aligned yet
                continue
            if end == len(text):
                return ids + [i for begin, i in places if begin >= done]
            cut = self._last_stable(text, max(done + 1, end - shared), end)
            if cut is None or not any(begin == cut for begin, _ in places):
                shared *= 2
                if shared > size:
                    size *= 2
                continue
            ids += [i for begin, i in places if begin >= done and begin < cut]
            start, done, size, shared = max(0, cut - overlap), cut, chunk + overlap, overlap

    def counts(self, texts: list[str]) -> list[int]:
        out = []
        for k in range(0, len(texts), GROUP):
            group = texts[k : k + GROUP]
            short = iter(self.model.encode([t for t in group if len(t) <= CHUNK], num_threads=1))
            out += [len(next(short)) if len(t) <= CHUNK else len(self.encode_long(t)) for t in group]
        return out


@functools.cache
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    Takes the columns doc_id and text and ignores others; ``model_file`` must be
    readable at that path on every worker.  Begin, end and other special tokens
    are not added.  A null text counts as empty and has no tokens.
    """
    ship_package(documents.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            tokens = pa.array(encoder.counts(texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(texts).cast(pa.int64()), tokens, pc.greater(tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
