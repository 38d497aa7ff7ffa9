"""Product quantization for compressing integer vectors to a few bytes each.

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of the nearest entry
in its subspace's codebook, found with a `Gnat`. Codebooks are trained on all vectors using integer arithmetic, so
they are identical regardless of partitioning or task retries. Vectors are never shuffled: in each iteration a task
emits one sum and one count per entry, no matter how many vectors are duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.llm.gnat import Gnat
from clientbook.llm.vectors import as_matrix

NUM_SUBVECTORS = 8
CODEBOOK_SIZE = 16
DEFAULT_ITERATIONS = 6


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks, with `entries` indexed by (subspace, entry, component)."""

    entries: np.ndarray

    @cached_property
    def _trees(self) -> list[Gnat]:
        return [Gnat(codebook) for codebook in self.entries]

    def checksum(self) -> str:
        """Return the SHA-256 of all components, comma-joined in order. Codes are only valid with their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into subvectors, indexed by (subspace, vector, component)."""
        num_subvectors, _, subvector_width = self.entries.shape
        width = num_subvectors * subvector_width
        if vectors.value_lengths().to_numpy().max(initial=0) > width:
            raise ValueError(
                f"the codebooks were fitted on vectors of at most {width} components"
            )
        matrix = as_matrix(vectors, width, np.int64)
        bounds = [
            int(bound)
            for values in (matrix, self.entries)
            if values.size
            for bound in (values.min(), values.max())
        ]
        if (max(bounds) - min(bounds)) ** 2 * width >= 2**63:
            raise OverflowError(
                "a squared distance may exceed 63 bits: quantize the vectors with a smaller scale"
            )
        return np.ascontiguousarray(
            matrix.reshape(len(matrix), num_subvectors, subvector_width).swapaxes(0, 1)
        )

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Given `cut` output, return nearest entry indices by (subspace, vector) and each vector's squared error."""
        neighbors = [
            tree.nearest(points) for tree, points in zip(self._trees, subvectors)
        ]
        return np.array([nearest.entry for nearest in neighbors]), sum(
            nearest.squared_distance for nearest in neighbors
        )


def _has_no_nulls(vector: Column | str) -> Column:
    return F.forall(vector, lambda component: component.isNotNull())


def _update_codebooks(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Update each entry to the mean of its assigned subvectors, rounded down. Unused entries are unchanged."""
    num_subvectors, codebook_size, subvector_width = codebooks.entries.shape
    # Store each entry's count as an extra component after its sums.
    shape = (num_subvectors, codebook_size, subvector_width + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            subvectors = codebooks.cut(batch["vector"])
            for subspace_totals, assignments, points in zip(
                totals, codebooks.assign(subvectors)[0], subvectors
            ):
                np.add.at(
                    subspace_totals,
                    assignments,
                    np.pad(points, ((0, 0), (0, 1)), constant_values=1),
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "total": totals.ravel()[flat_indices]}
        )

    sums = (
        vectors.select("vector")
        .mapInArrow(compute_partial_sums, "cell long, total long")
        .groupBy("cell")
        .sum("total")
    )
    totals = np.zeros(shape, np.int64)
    for flat_idx, total in sums.collect():
        totals.flat[flat_idx] = total
    counts = totals[..., -1:]
    return Codebooks(
        np.where(
            counts > 0, totals[..., :-1] // np.maximum(counts, 1), codebooks.entries
        )
    )


def fit_codebooks(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    parts: int = NUM_SUBVECTORS,
    entries: int = CODEBOOK_SIZE,
    rounds: int = DEFAULT_ITERATIONS,
) -> Codebooks:
    """Fit codebooks on all integer vectors (see `top_k.quantize`), initializing from those with the smallest ids.

    Each iteration scans the input once, so materialize it first if it is expensive to compute. Rows with a null vector
    or component are ignored. Short and empty vectors are zero-padded to the smallest multiple of `parts` that fits
    the longest. Every duplicate row counts, ties on id are broken by vector, and null ids sort last. With fewer rows
    than `entries`, each codebook has one entry per row, so empty input gives empty codebooks.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            "a code needs at least one part, and a codebook from 1 to 256 entries"
        )
    vectors = df.select(
        F.col(id_col).alias("id"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
    )
    vectors = vectors.filter(_has_no_nulls("vector"))
    max_width = vectors.agg(F.max(F.array_size("vector"))).first()[0] or 1
    subvector_width = -(-max_width // parts)
    init_vectors = (
        vectors.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
    )
    init_entries = as_matrix(init_vectors, parts * subvector_width, np.int64).reshape(
        len(init_vectors), parts, subvector_width
    )
    codebooks = Codebooks(init_entries.swapaxes(0, 1))
    for _ in range(rounds if len(init_vectors) else 0):
        codebooks = _update_codebooks(vectors, codebooks)
    return codebooks


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, vector_col: str = "vector"
) -> DataFrame:
    """Add each vector's `code` (one byte per subvector) and squared reconstruction `error` without a shuffle.

    Ties go to the lowest entry index. Rows with a null vector or component are dropped, short and empty vectors are
    zero-padded, duplicates are preserved and empty input gives an empty result. Other columns pass through unchanged,
    including nulls, but existing `code` and `error` columns are replaced. Errors must fit in 63 bits.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            assignments, errors = codebooks.assign(codebooks.cut(vectors))
            buffer = pa.py_buffer(assignments.T.astype(np.uint8).tobytes())
            codes = pa.Array.from_buffers(
                pa.binary(len(assignments)), len(vectors), [None, buffer]
            ).cast(pa.binary())
            yield pa.StructArray.from_arrays(
                [codes, pa.array(errors)], names=["code", "error"]
            )

    encoded = F.arrow_udf(encode, "code binary, error long")(
        F.col(vector_col).cast("array<bigint>")
    )
    return df.filter(_has_no_nulls(vector_col)).withColumns(
        {"code": encoded["code"], "error": encoded["error"]}
    )


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code. Return null for a null code."""

    def decode_subvector(subspace: int) -> Column:
        entry_idx = F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast(
            "int"
        )
        return F.from_json(
            F.lit(str(codebooks.entries[subspace].tolist())), "array<array<bigint>>"
        )[entry_idx]

    return F.concat(*map(decode_subvector, range(len(codebooks.entries))))
