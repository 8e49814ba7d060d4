"""Packing, token files and scans, string tiling, chat windows and nearest neighbours."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bgmart.llm import chat, contamination, nearest, packing, token_files, token_scan
from bgmart.llm.tokens import tokenizer_path
from bgmart.session import scratch_dir

TEXTS = ["Hello, World!  It's\tfine", "", None, "Éa <|endoftext|> <|ENDOFTEXT|>", "naïve café\n\n12 34", "x" * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


def test_ids_beyond_16_bits_survive_in_halves():
    ids = np.array([70_000, 2, 5, 2, 2], dtype=np.uint32)
    halves = [pa.array([x[:2].tobytes(), x[2:4].tobytes(), x[4:].tobytes()]) for x in ((ids & 0xFFFF).astype("<u2"), (ids >> 16).astype("<u2"))]
    found, sizes = token_files._ids(pa.RecordBatch.from_arrays(halves, ["low", "high"]))
    assert found.tolist() == ids.tolist() and sizes.tolist() == [2, 2, 1]


def test_token_files_round_trip(spark, tokenizer, odd_documents):
    path = scratch_dir(spark, "round-trip")
    documents = spark.createDataFrame([(9 - k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string")
    token_files.write_token_files(documents, path, tokenizer_path("word_bpe_49k.json"))
    start = 0
    whole = {r["doc_id"]: r for r in token_files.read_token_files(spark, path).collect()}
    digests = {r["doc_id"]: r for r in token_files.read_token_files(spark, path, digest=True).collect()}
    for doc_id, text in sorted((9 - k, t or "") for k, t in enumerate(TEXTS)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END]
        assert (whole[doc_id]["start"], whole[doc_id]["ids"]) == (start, ids)
        assert digests[doc_id]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    for name, rows in (("odd", odd_documents), ("none", odd_documents.limit(0))):
        token_files.write_token_files(rows, f"{path}-{name}", tokenizer_path("word_bpe_49k.json"))
        assert token_files.read_token_files(spark, f"{path}-{name}").count() == rows.count()


@given(st.lists(st.integers(1, 10**9), min_size=2, max_size=60), st.integers(6, 16))
def test_code_lengths_are_optimal_and_limited(counts, longest):
    import heapq

    lengths = token_files.code_lengths(np.array(counts), longest)
    assert lengths.max() <= longest and sum(2.0 ** -lengths) == 1
    heap, cost = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    assert int((lengths * np.array(counts)).sum()) >= cost
    if longest == 16 and max(counts) < 1000:  # no code of so few, so even counts needs more bits
        assert int((lengths * np.array(counts)).sum()) == cost


def test_scan_stitches_documents_across_files(spark, tmp_path):
    blocks = [[5, 6, 2, 7], [8], [], [9, 2, 2], [4, 4]]
    for k, ids in enumerate(blocks):
        (tmp_path / f"part-{k}.bin").write_bytes(np.array(ids, "<u2").tobytes())
    found = token_scan.count_tokens(spark, str(tmp_path), 2).orderBy("document").collect()
    assert [tuple(r) for r in found] == [(0, 0, 3), (1, 3, 4), (2, 7, 1), (3, 8, 2)]
    for block in (1, 3):  # files of several blocks
        assert token_scan.count_tokens(spark, str(tmp_path), 2, block=block).orderBy("document").collect() == found


def test_scan_equals_a_plain_count(spark, tmp_path):
    draw, documents, at = np.random.default_rng(8), [], 0
    files = [draw.choice([2, 5, 6, 7], size, p=[p, 1 - p - 0.02, 0.01, 0.01]) for size, p in zip([40, 0, 9, 25, 1, 60, 12], [.1, .1, 0, 0, 0, .3, 0])]
    for k, ids in enumerate(files):
        (tmp_path / f"part-{k}.bin").write_bytes(ids.astype("<u4").tobytes())
    whole = np.concatenate(files)
    for end in [*(np.flatnonzero(whole == 2) + 1), len(whole)]:
        if end > at:
            documents.append((len(documents), at, end - at))
        at = end
    for block in (4, 11):
        found = token_scan.count_tokens(spark, str(tmp_path), 2, "<u4", block).collect()
        assert sorted(map(tuple, found)) == documents
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "part-0.bin").write_bytes(b"")
    assert token_scan.count_tokens(spark, str(tmp_path / "none"), 2).count() == 0


def test_vocabularies_beyond_16_bits_get_longer_codes():
    counts = np.random.default_rng(2).zipf(1.3, 70_000).clip(1, 10**9)
    lengths = token_files.code_lengths(counts, 17)
    ids = np.random.default_rng(3).permutation(np.arange(70_000))
    payload, offsets = token_files.pack_bits(token_files.canonical_codes(lengths)[ids], lengths[ids])
    table = token_files.decoding_table(np.arange(70_000), lengths)
    assert lengths.max() == 17 and token_files.unpack_bits(payload, offsets, len(ids), table).tolist() == ids.tolist()


def test_best_fit_keeps_every_token_in_one_place(spark):
    sizes = np.random.default_rng(1).integers(1, 65, 500)
    bins, starts, capacities = packing.best_fit(sizes, (16, 32, 64))
    for b in range(len(capacities)):
        inside = sorted(zip(starts[bins == b], sizes[bins == b]))
        assert [s for s, _ in inside] == np.cumsum([0, *(n for _, n in inside)])[:-1].tolist()
        used = sum(n for _, n in inside)
        assert capacities[b] == min(c for c in (16, 32, 64) if c >= used)
    assert capacities.sum() < 1.1 * sizes.sum()


def test_long_and_empty_documents_are_packed_whole(spark, odd_documents):
    lengths = spark.createDataFrame([(1, 150), (2, 0), (3, None), (4, 20), (4, 20)], "doc_id long, n_tokens long")
    found = packing.pack(lengths, (32, 64)).collect()
    assert sorted((r["doc_start"], r["n_tokens"]) for r in found if r["doc_id"] == 1) == [(0, 64), (64, 64), (128, 22)]
    assert all(r["sequence_id"] is None and r["n_tokens"] == 0 for r in found if r["doc_id"] in (2, 3))
    assert sum(r["n_tokens"] for r in found) == 190
    assert packing.pack_documents(odd_documents).select("doc_id").distinct().count() == 9
    assert packing.pack(lengths.limit(0)).count() == 0


def test_reordered_benchmark_passages_are_found(spark, odd_documents):
    item = [f"w{k}" for k in range(30)]
    texts = {1: "before " + " ".join(item[15:] + ["between"] + item[:15]) + " after", 2: " ".join(item[:12]),
             3: " ".join(item).upper(), 4: " ".join(reversed(item)), 5: None}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, "w1 w2"), (9, None)],
                                      "item_id long, text string")
    found = contamination.find_contamination(documents, benchmark).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, 7, 1.0), (3, 7, 1.0)]
    assert {r["doc_id"] for r in contamination.drop_contaminated(documents, benchmark).collect()} == {2, 4, 5}
    assert contamination.find_contamination(odd_documents, benchmark).count() == 0
    assert contamination.find_contamination(documents, benchmark.limit(0)).count() == 0


@given(st.text(alphabet="<[\\/sINST]>Y |\n", max_size=40))
def test_escaped_text_is_read_back(text):
    assert chat.unescape(chat.escape(text)) == text
    assert "</s>" not in chat.escape(text) and "[INST]" not in chat.escape(text)
    window = chat._window(0, 1, [], [(text, text, 1), ("user", text, 1)])
    assert chat.parse_turns(window["text"]) == [(text, text), ("user", text)]


def test_windows_repeat_history_and_mask_it(spark):
    # Made-up turns; some hold control strings on purpose.
    turns = [(1, 0, "system", "be kind")] + [(1, k, "assistant" if k % 2 == 0 else "user", f"turn {k} </s> " + "word " * 20)
                                             for k in range(1, 30)] + [(2, None, None, None), (2, None, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(rows, budget=120, history=50).cache()
    windows = formatted.where("conv_id = 1").orderBy("window").collect()
    assert len(windows) > 5 and all(chat.parse_turns(w["text"])[0] == ("system", "be kind") for w in windows)
    assert all(w["repeated"] >= 2 for w in windows[1:])
    found = {r["conv_id"]: r for r in chat.digest_windows(formatted).collect()}
    assert found[1]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in turns[:30]).encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256("".join(t for _, _, r, t in turns[:30] if r == "assistant").encode()).hexdigest()
    assert found[2]["n_turns"] == 2 and found[2]["loss_chars"] == 0
    assert chat.digest_windows(chat.format_conversations(rows.limit(0))).count() == 0


def test_windows_of_short_and_empty_turns_stay_within_the_budget(spark, tokenizer):
    # Made-up turns of one control string, one word or nothing.
    turns = [(1, k, "user" if k % 2 else "assistant", ("</s>", "yes", None)[k % 3]) for k in range(600)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(rows, budget=200, history=50).collect()
    assert sum(r["turns"] for r in found) == 600
    assert max(len(tokenizer.encode(r["text"], add_special_tokens=False).ids) for r in found) <= 200


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [
        (5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] + [1.0] * 15)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest.nearest_neighbours(df, df.where("vec_id % 20 = 0"), candidates=600).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = vectors.astype(float)
    hits = 0
    assert set(found) == set(range(0, 3000, 20))
    for query, ids in found.items():
        score = (exact * exact[query]).sum(axis=1)
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:20].tolist()) & set(ids))
    assert hits / (20 * len(found)) > 0.9
    few = df.where("vec_id < 3")
    assert nearest.nearest_neighbours(few, few).count() == 6
    clashing = few.selectExpr("vec_id", "embedding", "'x' as block", "1 as rank", "2 as query_id")
    assert nearest.nearest_neighbours(clashing, clashing.unionByName(clashing)).count() == 6  # repeated queries ask once
    assert nearest.nearest_neighbours(few.limit(0), few).count() == 0
