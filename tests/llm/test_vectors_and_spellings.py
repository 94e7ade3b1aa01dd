"""Vector searches and spelling variants against brute force, on small made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscope.llm.hard_negatives import LARGEST_SCORE, exact_scores, mine_hard_negatives
from txnscope.llm.nearest_neighbours import find_nearest, hadamard
from txnscope.llm.spelling_variants import group_spellings

VECTORS = "vec_id long, embedding array<float>, label int, id string, bucket string, score string"


def vector_rows(count=230, width=9, seed=5):
    """Random vectors, some of them copies of others, and rows that cannot take part."""
    rng = random.Random(seed)
    made = [[float(np.float32(rng.gauss(0, 1))) for _ in range(width)] for _ in range(count)]
    made[20:60] = [made[0]] * 40
    rows = [(k, v, rng.randint(0, 2)) for k, v in enumerate(made)]
    odd = [(900, None, 1), (901, [float("nan")] * width, 1), (902, [1.0, None], 1), (903, [float("inf")] + [0.0] * 8, 1), (None, made[3], 1), (904, made[4], None)]
    return rows + rows[:3] + odd


def as_table(spark, rows):
    return spark.createDataFrame([(i, v, label, "text", "text", "text") for i, v, label in rows], VECTORS)


def taking_part(rows):
    return {i: (v, label) for i, v, label in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}


def test_residue_products_equal_integer_products():
    rng = np.random.default_rng(1)
    for width, size in ((3, 5), (64, 300), (200, 1 << 20)):
        a, b = rng.integers(-size, size + 1, (7, width)), rng.integers(-size, size + 1, (11, width))
        a[0], b[0], b[1] = size, size, -size
        assert width * size * size < LARGEST_SCORE
        assert (exact_scores(a, b, width * size * size) == a @ b.T).all()


def brute_negatives(rows):
    held = {i: ([math.floor(256 * x) for x in v], label) for i, (v, label) in taking_part(rows).items() if label is not None}
    out = set()
    for anchor, (v, label) in held.items():
        if anchor % 5:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, (w, _) in held.items() if i != anchor)
        for less, positive in [(s, i) for s, i in ranked if held[i][1] == label][:5]:
            near = [(-s, i) for s, i in ranked if held[i][1] != label and -80 * less <= -100 * s <= -100 * less][:5]
            out |= {(anchor, positive, rank, i, -less, s) for rank, (s, i) in enumerate(near, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    from txnscope.llm import vector_blocks

    rows = vector_rows()
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vector_blocks, "BLOCK_QUERIES", 10)
    found = mine_hard_negatives(as_table(spark, rows), F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_negatives(rows)
    assert mine_hard_negatives(as_table(spark, []), F.col("vec_id") % 5 == 0).count() == 0


@pytest.mark.parametrize("stretch", [False, True])
def test_nearest_rows_equal_brute_force_when_all_axes_are_probed(spark, monkeypatch, stretch):
    from txnscope.llm import vector_blocks

    rows = vector_rows()
    if not stretch:
        rows = [(i, [x / math.hypot(*v) for x in v] if v and None not in v else v, label) for i, v, label in rows]
    rows.append((905, [0.0] * 9, 1))
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 30)
    found = find_nearest(as_table(spark, rows), F.col("vec_id") % 10 == 0, count=25, tables=2, probes=32).collect()
    held = {i: np.array(np.float32(v), dtype="f8") for i, (v, _) in taking_part(rows).items() if any(v)}
    expected = {}
    for q in (i for i in held if i % 10 == 0):
        ranked = sorted((-float((held[q] * v).sum()), i) for i, v in held.items() if i != q)[:25]
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    assert len(found) == len(expected)
    assert {(r.query_id, r["rank"]): r.id for r in found} == {k: i for k, (i, _) in expected.items()}
    assert all(r.score == pytest.approx(expected[r.query_id, r["rank"]][1], abs=1e-12) for r in found)


def test_default_index_finds_nine_of_ten_neighbours(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 64))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype("f4")
    found = find_nearest(as_table(spark, [(k, v.tolist(), 0) for k, v in enumerate(x)]), F.col("vec_id") % 20 == 0).collect()
    score = x[::20].astype("f8") @ x.astype("f8").T
    score[np.arange(75), np.arange(75) * 20] = -2
    nearest = {(20 * q, int(i)) for q, row in enumerate(np.argsort(-score, axis=1)[:, :20]) for i in row}
    assert len(nearest & {(r.query_id, r.id) for r in found}) >= 0.9 * len(nearest)
    assert find_nearest(as_table(spark, []), F.lit(True)).count() == 0


def test_hadamard_transform_keeps_lengths_and_undoes_itself():
    x = np.random.default_rng(2).normal(size=(5, 16))
    assert np.allclose(hadamard(hadamard(x)), x) and np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_forms_equal_brute_force(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 7))) for _ in range(160)] + ["aaaaa", "aaaaaa", "Straße", "strasse", "straÿe"]
    occurrences = [w for w in words for _ in range(rng.choice([2, 3, 4, 6, 9, 13, 20, 41]))]
    rng.shuffle(occurrences)
    texts = [" ".join(occurrences[k : k + 50]).upper().replace("É", "é") if k % 3 == 0 else "-".join(occurrences[k : k + 50]) for k in range(0, len(occurrences), 50)]
    found = {r.word: r for r in group_spellings(spark.createDataFrame([(t, "n", "word") for t in [*texts, None, "", "  "]], "text string, n string, word string")).collect()}

    import re
    from string import ascii_lowercase, ascii_uppercase

    lower = str.maketrans(ascii_uppercase, ascii_lowercase)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    assert found.keys() == counts.keys() and len(form) > 20
    for w, r in found.items():
        root = w
        while root in form:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.root, r.form_n) == (counts[w], len(near[w]), form.get(w), root, counts.get(form.get(w)))


def test_tables_without_words_give_no_spellings(spark):
    assert group_spellings(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
    with pytest.raises(ValueError):
        group_spellings(spark.createDataFrame([], "text string"), ratio=1)
