"""Ball k-means against comparing every part with every entry. All vectors are made up for the tests."""

import numpy as np
import pytest

from shopflow.llm.vector_codes import nearest_entries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, kept int"


def test_nearest_entries_equal_all_distances():
    rng = np.random.default_rng(4)
    for _ in range(200):
        width, n = int(rng.integers(1, 5)), int(rng.integers(1, 17))
        # Few distinct values give many ties and equal entries.
        entries, parts = rng.integers(-4, 5, (n, width)), rng.integers(-5, 6, (60, width))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        codes, error = nearest_entries(parts, rng.integers(0, n, 60), entries)
        assert np.array_equal(codes, distances.argmin(axis=1)) and np.array_equal(error, distances.min(axis=1))


def brute_force(vectors, rounds=6):
    v = np.floor(np.array(vectors, np.float64) * 4096).astype(np.int64).reshape(len(vectors), 8, -1)
    books = v[:16].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distances = ((v[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        if step < rounds:
            for p, i in np.ndindex(books.shape[:2]):
                members = v[codes[:, p] == i, p]
                if len(members):
                    books[p, i] = members.sum(axis=0) // len(members)
    return ["".join(f"{c:02x}" for c in row) for row in codes], distances.min(axis=2).sum(axis=1).tolist(), books


@pytest.mark.parametrize("n", [1, 5, 16, 400])
def test_codes_equal_brute_force(spark, n):
    rng = np.random.default_rng(n)
    vectors = (rng.normal(0, 0.2, (n, 16)) + rng.integers(0, 3, (n, 1))).astype(np.float32)
    vectors[n // 2:] = vectors[:n - n // 2]  # repeated vectors
    rows = [(i, v.tolist(), i % 3 or None, "clash", 1) for i, v in enumerate(vectors)]
    odd = [(-3, None, 1, "", 1), (-2, [None] * 16, 1, "", 1), (-1, [float("nan")] + [0.0] * 15, 1, "", 1), (n, [float("inf")] * 16, None, "", 1)]
    coded, books = vector_codes(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), keep="label")
    codes, errors, expected_books = brute_force(vectors)
    assert [tuple(r) for r in coded.orderBy("vec_id").collect()] == [(i, i % 3 or None, c, e) for i, (c, e) in enumerate(zip(codes, errors, strict=True))]
    assert np.array_equal(books, expected_books)


def test_odd_tables(spark):
    coded, books = vector_codes(spark.createDataFrame([(1, None, 1, "", 1)], SCHEMA))
    assert coded.columns == ["vec_id", "code", "error"] and coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="components"):
        vector_codes(spark.createDataFrame([(1, [1.0] * 8, 1, "", 1), (2, [1.0] * 16, 1, "", 1)], SCHEMA))
