"""Removal of byte strings that repeat across documents, by sorting suffixes.

Every string of ``length`` bytes that also starts in a document with a smaller id is removed.
Sorting all suffixes of a corpus would need many times its size, so suffixes meet in three steps:

1. Anchors.  Each window of ``length`` bytes picks its smallest ``GRAM``-byte string by hash.  Equal
   windows pick the same one, so a repeat is only possible between windows of equal anchors.
   Neighbouring windows share an anchor and are handled as one span.
2. Spans that are equal as a whole repeat as a whole; their hashes decide that.
3. Spans with equal anchors and different surroundings may repeat in part.  Only their text is sent,
   and the suffixes that start at their windows are sorted deep-shallow: word by word to a shallow
   depth, and by blind tries where longer prefixes are shared.

Repeats inside one batch of documents are settled before the shuffle, so a passage that most
documents hold does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse.llm.chunk_table import ragged
from jobpulse.llm.hashing import in_parts, mixed, span_hashes, utf8_slices
from jobpulse.session import materialize

GRAM = 16
SHALLOW = 32
#: Spans of windows: where they start in their document, and how many windows they have.
WINDOWS = np.dtype([("anchor", "<u8"), ("start", "<u4"), ("windows", "<u2")])
SPAN = np.dtype([("id", "<i8"), ("text", "<i8"), *WINDOWS.descr])
ENTRY = np.dtype([("whole", "<u8"), ("doc", "<u4"), *WINDOWS.descr])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    least, reach = values, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - reach: width - reach + n])


def anchored_spans(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(entries, rows) of all windows of ``length`` bytes that lie within one row."""
    starts = np.flatnonzero(np.diff(offsets) >= length)
    if not len(starts):
        return np.zeros(0, ENTRY), starts
    gram = min(GRAM, length)
    at = np.arange(len(data) - gram + 1)
    hashes = span_hashes(data, at, at + gram)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)  # the position breaks ties
    anchor = (_sliding_min((hashes & ~low) | at.astype(np.uint64), length - gram + 1) & low).astype(np.int64)
    counts = offsets[starts + 1] - offsets[starts] - length + 1
    window, row = ragged(offsets[starts], counts), np.repeat(starts, counts)
    anchor = anchor[window]
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    out = np.zeros(len(new), ENTRY)
    first, row, anchor = window[new], row[new], anchor[new]
    out["windows"] = np.diff(np.append(new, len(window)))
    out["start"] = first - offsets[row]
    out["anchor"] = hashes[anchor]
    out["whole"] = (span_hashes(data, first, first + out["windows"] + (length - 1))
                    ^ mixed((anchor - first).astype(np.uint64)))
    return out, row


def _repeats(entries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries equal, as a whole, one of a smaller id."""
    frame = pd.DataFrame({"a": entries["anchor"] ^ mixed(entries["whole"]), "b": entries["whole"], "id": ids})
    repeated = np.flatnonzero(frame.duplicated(["a", "b"], keep=False))
    part = frame.iloc[repeated]
    out = np.zeros(len(entries), bool)
    out[repeated] = (part["id"] > part.groupby(["a", "b"], sort=False)["id"].transform("min")).to_numpy()
    return out


def _to_documents(ids: np.ndarray, texts: np.ndarray, doc: np.ndarray, spans: np.ndarray, partial: bool,
                  parts: int) -> pa.RecordBatch:
    """Spans packed into one row per part of the documents they belong to."""
    part = (mixed(ids[doc].view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    packed = np.zeros(len(doc), SPAN)
    for name in spans.dtype.names:
        packed[name] = spans[name]
    packed["id"], packed["text"] = ids[doc], texts[doc]
    return pa.RecordBatch.from_arrays(
        [pa.array(part[order][cuts]), pa.array([partial] * len(cuts), pa.bool_()),
         pa.array([x.tobytes() for x in np.split(packed[order], cuts[1:])] if len(doc) else [], pa.binary())],
        ["part", "partial", "spans"])


def _per_document(packed: DataFrame, parts: int) -> DataFrame:
    """(id, text_hash, whole, partial): the spans of each document in one row."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {False: [np.zeros(0, SPAN)], True: [np.zeros(0, SPAN)]}
        for batch in batches:
            for partial, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kinds[partial].append(np.frombuffer(spans, SPAN))
        n_whole = sum(map(len, kinds[False]))
        spans = np.concatenate(kinds[False] + kinds[True])
        if not len(spans):
            return
        order = np.lexsort((np.arange(len(spans)) >= n_whole, spans["text"], spans["id"]))
        spans, partial = spans[order], (order >= n_whole)
        new = (np.diff(spans["id"], prepend=0) != 0) | (np.diff(spans["text"], prepend=0) != 0)
        new[0] = True
        cuts = np.flatnonzero(new)
        ends = np.append(cuts[1:], len(spans))
        middle = ends - np.add.reduceat(partial.astype(np.int64), cuts)
        raw = spans[["anchor", "start", "windows"]].astype(WINDOWS)
        cut = lambda a, b: pa.array([raw[i:j].tobytes() for i, j in zip(a.tolist(), b.tolist())], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(spans["id"][cuts].copy()), pa.array(spans["text"][cuts].copy()),
             cut(cuts, middle), cut(middle, ends)], ["id", "text_hash", "whole", "partial"])

    return packed.repartitionById(parts, "part").mapInArrow(
        gathered, "id long, text_hash long, whole binary, partial binary")


def _find_spans(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """(id, text_hash, whole, partial): a document's spans that repeat as a whole, and those that may
    repeat in part."""
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids, texts = (batch.column(i).to_numpy() for i in (0, 1))
            found = []
            for first, data, offsets in utf8_slices(batch.column(2)):
                entries, row = anchored_spans(data, offsets, length)
                entries["doc"] = first + row
                found.append(entries)
            if not found:
                continue
            entries = np.concatenate(found)
            settled = _repeats(entries, ids[entries["doc"]])
            part = np.where(settled, entries["doc"], mixed(entries["anchor"])) % parts
            order = np.argsort(part.astype(np.uint32) * 2 + settled, kind="stable")
            group = (part * 2 + settled)[order].astype(np.int64)
            cuts = np.flatnonzero(np.diff(group, prepend=-1))
            for own in np.split(order, cuts[1:]) if len(order) else []:
                docs_here, entries["doc"][own] = np.unique(entries["doc"][own], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(part[own[0]])], pa.int32()), pa.array([bool(settled[own[0]])]),
                     *(pa.array([x.tobytes()], pa.binary())
                       for x in (ids[docs_here], texts[docs_here], entries[own]))],
                    ["part", "settled", "ids", "texts", "entries"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, entries, n = [], [], [], 0
        for batch in batches:
            for _, settled, i, t, e in zip(*(c.to_pylist() for c in batch.columns)):
                i, t, e = np.frombuffer(i, np.int64), np.frombuffer(t, np.int64), np.frombuffer(e, ENTRY)
                if settled:
                    yield _to_documents(i, t, e["doc"], e[["start", "windows"]], False, parts)
                    continue
                e = e.copy()
                e["doc"] += n
                n += len(i)
                ids.append(i), texts.append(t), entries.append(e)
        if not entries:
            return
        ids, texts, entries = np.concatenate(ids), np.concatenate(texts), np.concatenate(entries)
        own = ids[entries["doc"]]
        whole = _repeats(entries, own)
        yield _to_documents(ids, texts, entries["doc"][whole], entries[whole][["start", "windows"]],
                            False, parts)
        entries, own = entries[~whole], own[~whole]
        # What is left is a span's first document; other spans of its anchor may overlap with it.
        frame = pd.DataFrame({"anchor": entries["anchor"], "id": own})
        frame = frame[frame.duplicated("anchor", keep=False)]
        ends = frame.groupby("anchor", sort=False)["id"].transform
        partial = entries[frame.index[ends("min") < ends("max")]]
        yield _to_documents(ids, texts, partial["doc"], partial[["anchor", "start", "windows"]], True, parts)

    blocks = docs.mapInArrow(dealt, "part int, settled boolean, ids binary, texts binary, entries binary")
    return _per_document(blocks.repartitionById(parts, "part").mapInArrow(
        met, "part int, partial boolean, spans binary"), parts)


def blind_trie(strings: list[bytes]) -> list[list[int]]:
    """Places of equal strings, in sorted order, for strings of one length.

    The trie keeps only the depths at which strings branch.  A new string goes down by the bytes at
    those depths alone and is then compared once, with the leaf it reaches.
    """
    root: list = [strings[0], [0]]  # leaf: string, places; inner node: depth, children by byte
    for place, s in enumerate(strings[1:], 1):
        node = root
        while isinstance(node[0], int):
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        if node[0] == s:
            node[1].append(place)
            continue
        depth = next(i for i, (x, y) in enumerate(zip(node[0], s)) if x != y)
        branch = node[0][depth]
        node = root
        while isinstance(node[0], int) and node[0] < depth:
            node = node[1][s[node[0]]]
        if node[0] == depth:
            node[1][s[depth]] = [s, [place]]
        else:
            node[:] = [depth, {branch: list(node), s[depth]: [s, [place]]}]
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node[0], int):
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            out.append(node[1])
    return out


def equal_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A class number for the ``length`` bytes from each start; equal strings share it.

    Suffixes are sorted by words of eight bytes until ``SHALLOW`` bytes; only groups that are still
    tied and not all equal are ordered further, each by a blind trie.
    """
    padded = np.concatenate([data, np.zeros(SHALLOW + 8, np.uint8)]).astype(np.uint64)
    n = len(data) + SHALLOW
    word = np.zeros(n, np.uint64)
    for i in range(8):
        word = (word << np.uint64(8)) | padded[i: i + n]
    label, order = np.zeros(len(starts), np.int64), np.arange(len(starts))
    for depth in range(0, min(SHALLOW, length), 8):
        key = word[starts + depth]
        if length - depth < 8:
            key >>= np.uint64(8 * (8 - length + depth))
        # Only suffixes that are tied so far are sorted on.
        order = order[np.lexsort((key[order], label[order]))]
        new = (np.diff(label[order], prepend=-1) != 0) | np.append(True, np.diff(key[order]) != 0)
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        label[order] = label[order] + first - np.maximum.accumulate(
            np.where(np.diff(label[order], prepend=-1) != 0, np.arange(len(order)), 0))
        tied = ~new
        tied[:-1] |= ~new[1:]
        order = order[tied]
    if length <= SHALLOW or not len(order):
        return label
    order = order[np.argsort(label[order], kind="stable")]
    tails = data[starts[order][:, None] + np.arange(SHALLOW, length)]
    cuts = np.flatnonzero(np.diff(label[order], prepend=-1))
    first = np.repeat(cuts, np.diff(np.append(cuts, len(order))))
    differ = np.logical_or.reduceat((tails != tails[first]).any(axis=1), cuts)
    ends = np.append(cuts[1:], len(order))
    for a, b in zip(cuts[differ].tolist(), ends[differ].tolist()):
        rank = 0
        for places in blind_trie([t.tobytes() for t in tails[a:b]]):
            label[order[np.array(places) + a]] += rank
            rank += len(places)
    return label


def _compare_parts(contexts: DataFrame, length: int, parts: int) -> DataFrame:
    """(id, text_hash, whole, partial): windows of partly repeating spans that start in a smaller id too.

    ``contexts`` is sorted by anchor within its partitions, so that whole anchors are compared
    while the rest of a partition is still unread.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            kept = table if kept is None else pa.concat_tables([kept, table])
            anchor = kept.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            yield from settle(kept.slice(0, whole))
            kept = kept.slice(whole)
        if kept is not None:
            yield from settle(kept)

    def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        text = table.column("context").combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset: text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
        counts = np.diff(offsets) - length + 1
        window, row = ragged(offsets[:-1] - offsets[0], counts), np.repeat(np.arange(len(counts)), counts)
        ids, texts, start = (table.column(c).to_numpy() for c in ("id", "text_hash", "start"))
        same = equal_suffixes(data, window, length)
        least = np.full(len(window) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, same, ids[row])
        hit = np.flatnonzero(ids[row] > least[same])
        spans = np.zeros(len(hit), WINDOWS)
        spans["start"] = start[row[hit]] + window[hit] - (offsets[:-1] - offsets[0])[row[hit]]
        spans["windows"] = 1
        joined = np.flatnonzero((np.diff(row[hit], prepend=-1) != 0)
                                | (np.diff(spans["start"].astype(np.int64), prepend=-9) != 1))
        runs = spans[joined]
        runs["windows"] = np.diff(np.append(joined, len(hit)))
        yield _to_documents(ids, texts, row[hit[joined]], runs, False, parts)

    return _per_document(contexts.mapInArrow(compared, "part int, partial boolean, spans binary"), parts)


def _contexts(docs: DataFrame, partial: DataFrame, length: int) -> DataFrame:
    """(anchor, id, text_hash, start, context): the text of every partly repeating span."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            spans = [np.frombuffer(s, WINDOWS) for s in batch.column(3).to_pylist()]
            row = np.repeat(np.arange(len(spans)), [len(s) for s in spans])
            flat = np.concatenate([np.zeros(0, WINDOWS), *spans])
            texts = [(t or "").encode() for t in batch.column(2).to_pylist()]
            context = [texts[r][a: a + n + length - 1]
                       for r, a, n in zip(row.tolist(), flat["start"].tolist(), flat["windows"].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(flat["anchor"].copy().view(np.int64)),
                 batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array(flat["start"].astype(np.int64)), pa.array(context, pa.binary())],
                ["anchor", "id", "text_hash", "start", "context"])

    return (docs.join(partial, ["id", "text_hash"]).select("id", "text_hash", "text", "partial")
            .mapInArrow(cut, "anchor long, id long, text_hash long, start long, context binary"))


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 50, id_column: str = "doc_id",
                   text_column: str = "text", into: str = "repeats") -> DataFrame:
    """``docs`` with a column ``into`` of (n_bytes, n_removed, n_spans, kept): the row's UTF-8 text
    without every byte that a string of ``length`` bytes covers which also starts in a row with a
    smaller id.

    Strings are judged on the input, so overlapping repeats all go, and never cross rows.  The first
    document keeps its text, also where it repeats itself.  Null text is empty; texts shorter than
    ``length`` and rows without an id are kept whole and remove nothing elsewhere.  Rows that repeat
    an id do not remove each other's text.  ``kept`` is binary, as a cut may split a character.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    keyed = docs.select("*", docs[id_column].cast("long").alias("__id"), F.xxhash64(text).alias("__hash"),
                        text.alias("__text"))
    long_enough = (keyed.filter(F.col("__id").isNotNull() & (F.octet_length("__text") >= length))
                   .select(F.col("__id").alias("id"), F.col("__hash").alias("text_hash"),
                           F.col("__text").alias("text")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = materialize(spark, _find_spans(long_enough, length, parts))
    contexts = _contexts(long_enough, spans.filter("octet_length(partial) > 0"), length)
    more = materialize(spark, _compare_parts(
        contexts.repartition("anchor").sortWithinPartitions("anchor"), length, parts))
    result = pa.struct([(n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")] + [("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = []
            for text, found in zip(batch.column(-2).to_pylist(), batch.column(-1).to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int32)
                spans = np.frombuffer(b"".join(found or []), WINDOWS)
                np.add.at(edge, spans["start"], 1)
                np.add.at(edge, spans["start"] + spans["windows"].astype(np.int64) + length - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                rows.append({"n_bytes": len(data), "n_removed": int(gone.sum()),
                             "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                             "kept": data[~gone].tobytes()})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(rows, result)], schema.names)

    found = (spans.union(more)
             .groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"))
             .agg(F.collect_list("whole").alias("__spans")))
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.StructType.fromDDL(
        "n_bytes long, n_removed long, n_spans long, kept binary"))])
    return (keyed.join(found, ["__id", "__hash"], "left").select(*docs.columns, "__text", "__spans")
            .mapInArrow(cut, schema))
