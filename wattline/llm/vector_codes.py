"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

Codebooks are fitted in rounds, as each entry moves to the mean of its parts.
Most parts keep their entry from one round to the next, and bounds prove it
without comparing them with all entries. A bound is an exact distance together
with the round in which it was measured. As all earlier codebooks are kept, it
is corrected by how far the entry really moved since then, start to end. That
is never more than the length of its path, which most methods add up, so fewer
bounds fail. Where they do, the part is compared with all entries exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.stages import Rewritten, store_stage
from wattline.llm.vectors import as_lists, as_matrix, means, moved_sums, whole_components

# near: squared distance to the part's entry; far: to the nearest other entry; each with the round of its measurement.
_KINDS = {"codes": pa.int32(), "near": pa.int64(), "near_round": pa.int32(), "far": pa.int64(), "far_round": pa.int32()}
_STATE = (
    "vec_id long, label string, x array<int>, before array<int>, "
    "codes array<int>, near array<long>, near_round array<int>, far array<long>, far_round array<int>"
)
_NO_OTHER = 1 << 62


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(axis=-1)


def reassign(x: np.ndarray, history: np.ndarray, bounds: dict[str, np.ndarray], exact: bool = False) -> int:
    """Update ``bounds`` of one part so that its codes name the nearest entries of the newest codebook.

    ``x`` has a row per vector, ``history`` the codebooks of all rounds so far.
    A code of -1 means none yet. ``exact`` also measures every distance to the
    chosen entry anew. Returns how many rows were compared with all entries.
    """
    now, entries = len(history) - 1, history.shape[1]
    newest = history[now]
    shift = np.sqrt(_squared(history, newest).astype(np.float64))
    others = np.where(np.eye(entries, dtype=bool), 0, shift[:, None, :]).max(axis=2)
    codes, near, near_round, far, far_round = (bounds[name] for name in _KINDS)

    def unproven(rows: np.ndarray) -> np.ndarray:
        code = codes[rows]
        measured = np.sqrt(far[rows].astype(np.float64))
        moved = others[far_round[rows], code]
        most = np.sqrt(near[rows].astype(np.float64)) + shift[near_round[rows], code]
        # The margin covers rounding of the roots.
        return rows[most + 1e-9 * (measured + moved + 1) >= measured - moved]

    known = np.flatnonzero(codes >= 0)
    measure = known if exact else unproven(known)
    near[measure] = _squared(x[measure], newest[codes[measure]])
    near_round[measure] = now
    rescan = np.concatenate([np.flatnonzero(codes < 0), unproven(measure)])
    distances = np.stack([_squared(x[rescan], entry) for entry in newest], axis=1)
    chosen = distances.argmin(axis=1)
    at = np.arange(len(rescan))
    codes[rescan], near[rescan] = chosen, distances[at, chosen]
    distances[at, chosen] = _NO_OTHER
    far[rescan] = distances.min(axis=1)
    near_round[rescan] = far_round[rescan] = now
    return len(rescan)


def _advance(history: np.ndarray, exact: bool = False):
    """Assign every part to the nearest entry of the newest codebook; ``history`` is rounds x parts x entries x width."""
    _, parts, _, width = history.shape

    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("x"), parts * width).reshape(-1, parts, width)
            state = {name: as_matrix(batch.column(name), parts) for name in _KINDS}
            for part in range(parts):
                reassign(x[:, part], history[:, part], {name: values[:, part] for name, values in state.items()}, exact)
            columns = {name: batch.column(name) for name in ("vec_id", "label", "x")} | {"before": batch.column("codes")}
            columns |= {name: as_lists(state[name], kind) for name, kind in _KINDS.items()}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return advance


def encode_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, length: int = 64, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """Replace each of ``parts`` equal parts of every vector by the nearest of ``entries`` codebook entries.

    ``vectors`` needs ``vec_id`` (long), ``embedding`` and ``label``; other
    columns are ignored. Components are rounded down to multiples of
    1 / ``scale``. A part's codebook starts at that part of the vectors with
    the smallest ids. Of equally near entries, the lower index wins.

    Returns one row per usable vector (``vec_id``, ``label``, ``codes`` and
    ``error``, its squared distance from what the codes stand for) and the
    codebooks, parts x entries x components. Left out are vectors that are
    null, have another length or hold null or non-finite components. A vector
    without an id is coded but never a start; rows that repeat an id count
    each. With fewer vectors than entries there is an entry per vector, and
    none for an empty table.
    """
    if length % parts:
        raise ValueError(f"{length} components do not make {parts} equal parts")
    width = length // parts
    usable = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), whole_components(F.col("embedding"), scale, length).alias("x")
    )
    state = store_stage(usable.where("x is not null"), "vectors")
    starts = state.where("vec_id is not null").orderBy("vec_id", "x").limit(entries).collect()
    codebooks = np.array([row.x for row in starts], np.int64).reshape(-1, parts, width).swapaxes(0, 1)
    if not starts:
        return state.select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error")), codebooks

    state = state.withColumns({name: F.array_repeat(F.lit(-1 if name == "codes" else 0), parts) for name in _KINDS})
    versions = Rewritten(vectors.sparkSession, "codes")
    members = np.zeros((parts, len(starts), width + 1), np.int64)
    history = codebooks[None]
    for _ in range(rounds):
        state = versions.store(state.mapInArrow(_advance(history), _STATE))
        members += moved_sums(state, parts, len(starts), width)
        history = np.concatenate([history, means(members, history[-1])[None]])
    last = state.mapInArrow(_advance(history, exact=True), _STATE)
    error = F.aggregate("near", F.lit(0).cast("long"), lambda total, distance: total + distance)
    return store_stage(last.select("vec_id", "label", "codes", error.alias("error")), "coded"), history[-1]


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the vectors in ``folder``, with the error summed over each label and a digest of the codebooks.

    A sum that does not fit 64 bits is null.
    """
    coded, codebooks = encode_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
