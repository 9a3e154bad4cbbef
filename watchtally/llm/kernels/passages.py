"""Word-level kernels for :mod:`watchtally.llm.repeated_passages`."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchtally.llm.kernels.arrays import (
    ROLLING_BASE,
    coverage_mask,
    ranges,
    mix64,
    split_batches,
)
from watchtally.llm.kernels.fm_index import SEPARATOR, FMIndex
from watchtally.llm.kernels.words import Words

_ANCHOR_WORDS = 8
_CONTENT_SEED, _WINDOW_SEED = 0, 1
_SPANS_TYPE = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` words, grouped into passages by their anchors (minimizer hashes)."""

    length: int

    def shared_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count distinct ``passages`` per ``anchor`` in each batch, keeping anchors with more than one."""
        for batch in batches:
            passages = pa.Table.from_batches(
                self.passages(np.empty(0, np.int64), [batch])
            )
            _, distinct_rows = np.unique(
                passages["content"].to_numpy(), return_index=True
            )
            anchors, counts = np.unique(
                passages["anchor"].to_numpy()[distinct_rows], return_counts=True
            )
            yield pa.record_batch(
                {"anchor": anchors[counts > 1], "passages": counts[counts > 1]}
            )

    def passages(
        self, hot_anchors: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the document ``key``, ``begin``, ``end`` and ``content`` hash per run of windows sharing an ``anchor``.

        Windows whose anchor is in ``hot_anchors``, which must be sorted, use a hash of the whole window instead.
        Long runs are split to keep passages under twice the window length. A passage can contain duplicate
        windows only if its anchor occurs more than once in it, which ``overlaps_itself`` flags.
        """
        for batch in split_batches(batches):
            words = Words(batch["text"])
            window_starts, window_rows = ranges(
                words.first[:-1], words.first[1:] - self.length + 1
            )
            ngram_hashes = self._phrase_hashes(words)
            anchors = _sliding_minimum(
                ngram_hashes, self.length - self._anchor_words + 1
            )[window_starts]
            if len(hot_anchors):
                is_hot = (
                    hot_anchors.take(np.searchsorted(hot_anchors, anchors), mode="clip")
                    == anchors
                )
                hot_starts = window_starts[is_hot]
                anchors[is_hot] = words.digests(
                    hot_starts, hot_starts + self.length, _WINDOW_SEED
                ).view(np.int64)

            is_run_start = np.diff(window_rows, prepend=-1) != 0
            is_run_start[1:] |= anchors[1:] != anchors[:-1]
            offset_in_run = window_starts - np.maximum.accumulate(
                np.where(is_run_start, window_starts, 0)
            )
            first_windows = np.flatnonzero(offset_in_run % self.length == 0)
            starts = window_starts[first_windows]
            passage_rows = window_rows[first_windows]
            ends = (
                starts
                + np.diff(first_windows, append=len(window_starts))
                + self.length
                - 1
            )
            ngram_starts, passage_ids = ranges(starts, ends - self._anchor_words + 1)
            anchor_counts = np.bincount(
                passage_ids[
                    ngram_hashes[ngram_starts] == anchors[first_windows][passage_ids]
                ],
                minlength=len(first_windows),
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(passage_rows),
                    "begin": (starts - words.first[passage_rows]).astype(np.int32),
                    "end": (ends - words.first[passage_rows]).astype(np.int32),
                    "anchor": anchors[first_windows],
                    "content": words.digests(starts, ends, _CONTENT_SEED).view(
                        np.int64
                    ),
                    "overlaps_itself": anchor_counts > 1,
                }
            )

    @property
    def _anchor_words(self) -> int:
        return min(_ANCHOR_WORDS, (self.length + 1) // 2)

    def _phrase_hashes(self, words: Words) -> np.ndarray:
        """Hash the n-gram starting at each word. The minimum hash in a window is its anchor."""
        hashes = word_hashes = words.hashes()
        for offset in range(1, self._anchor_words):
            hashes = hashes[:-1] * ROLLING_BASE + word_hashes[offset:]
        return mix64(hashes).view(np.int64)

    def repeated_intervals(self, shard: pa.Table) -> pa.Table:
        """Find duplicate spans by building an FM-index of a shard's passages and querying it with each passage.

        Returns the passage's ``anchor`` and ``content`` for each word range ``[first, last)`` covered by
        repeated windows. A passage with multiple ``copies`` is indexed only once, so a single match is
        enough to mark it as repeated.
        """
        words = Words(shard["text"].combine_chunks())
        symbols = np.insert(words.ids() + 1, words.first[1:], SEPARATOR)
        starts = words.first[:-1] + np.arange(len(shard))
        ends = starts + words.counts
        min_counts = np.where(shard["copies"].to_numpy() > 1, 1, 2)
        index = FMIndex(symbols)

        # One search from a passage's end covers every window in the matched suffix, usually the whole passage.
        suffix_lengths = index.matching_statistics(
            symbols, ends, min_counts, int(words.counts.max())
        )
        remaining_ends, passage_ids = ranges(
            starts + self.length, np.minimum(ends, ends - suffix_lengths + self.length)
        )
        remaining_lengths = index.matching_statistics(
            symbols, remaining_ends, min_counts[passage_ids], self.length
        )

        match_ends = np.concatenate((ends, remaining_ends))
        match_lengths = np.concatenate((suffix_lengths, remaining_lengths))
        meets_min_length = match_lengths >= self.length
        is_repeated = coverage_mask(
            (match_ends - match_lengths)[meets_min_length],
            match_ends[meets_min_length],
            len(symbols),
        )
        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
        rows = np.searchsorted(starts, boundaries[::2], side="right") - 1
        span_starts, span_ends = (boundaries.reshape(-1, 2).T - starts[rows]).astype(
            np.int32
        )
        passages = shard.select(["anchor", "content"]).take(rows)
        return passages.append_column("first", pa.array(span_starts)).append_column(
            "last", pa.array(span_ends)
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def cut_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the ``anchor``, ``content``, ``copies`` and ``text`` of each passage in the ``wanted`` column."""
    for batch in split_batches(batches):
        words, requested = Words(batch["text"]), batch["wanted"].flatten()
        doc_offsets = np.repeat(
            words.first[:-1], pc.list_value_length(batch["wanted"]).to_numpy()
        )
        texts = words.joined(
            doc_offsets + requested.field("begin").to_numpy(),
            doc_offsets + requested.field("end").to_numpy(),
        )
        columns = {
            name: requested.field(name) for name in ("anchor", "content", "copies")
        }
        yield pa.record_batch(columns | {"text": pa.array(texts, pa.binary())})


def remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted word ``spans`` and remove them along with their trailing whitespace."""
    for batch in split_batches(batches):
        words = Words(batch["text"])
        merged = [_merge_spans(spans or []) for spans in batch["spans"].to_pylist()]
        cleaned_texts = []
        for row, (text, spans) in enumerate(zip(words.texts, merged)):
            byte_offsets = [
                0,
                *(
                    words.byte_position(row, word_index)
                    for span in spans
                    for word_index in span
                ),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
                )
            )
        is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "text": pa.array(cleaned_texts, pa.binary(), mask=is_null).view(
                    pa.string()
                ),
                "n_words": words.counts,
                "n_removed": pa.array(
                    [sum(end - start for start, end in spans) for spans in merged],
                    pa.int64(),
                ),
                "spans": pa.array(merged, _SPANS_TYPE),
            }
        )


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged = []
    for span in spans:
        if merged and span["begin"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["begin"], span["end"]))
    return merged
