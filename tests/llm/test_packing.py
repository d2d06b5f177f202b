import math
import random
import zlib
from collections import Counter
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm import jobs
from foldwise.llm.packing import (
    SwapSearch,
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
)
from foldwise.llm.tokens import (
    TOKEN_DTYPE,
    Encoder,
    tokenize_and_split,
    default_tokenizer_path,
)
from foldwise.sources.outputs import Output
from tests.llm.texts import documents, read, add_conflicting_columns


def expected_pieces(rows) -> Counter:
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_DTYPE,
        )
        for piece, stop in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(0, stop - 1024)
            pieces[
                doc_id,
                piece,
                start,
                stop - start,
                zlib.crc32(ids[start:stop].tobytes()),
            ] += 1
    return pieces


def assert_contiguous_packing(packed_pdf: pd.DataFrame, capacity: int) -> None:
    packed_pdf = packed_pdf.sort_values("offset")
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - packed_pdf.length == packed_pdf.offset
    ).all() and end_offsets.max() <= capacity


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_ids(name, monkeypatch):
    monkeypatch.setattr("foldwise.llm.tokens.REMEMBERED_BYTES", 10_000)
    path = Path(default_tokenizer_path()).with_name(name)
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r..,!\"'$1é😀\0\x1c\x7f\x85\xa0  　",
        "the",
        "s",
        "'ll",
        "<|endoftext|>",
    ]
    encoder = Encoder(path.read_text())
    tokenizer = Tokenizer.from_file(str(path))
    for batch_size in (0, 1, 1000, 1000, 1000):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(12)))
                for _ in range(batch_size)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_swap_search_uses_fewer_bins_than_best_fit():
    lengths = [5, 5, 4, 4, 3, 3]
    initial_bins = best_fit_decreasing(lengths, 12)
    assert (len(initial_bins), len(SwapSearch(lengths, initial_bins, 12).run())) == (
        3,
        2,
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=40))
def test_swap_search_reaches_local_maximum_of_squared_fill(lengths):
    bins = SwapSearch(lengths, [[item] for item in range(len(lengths))], 40).run()
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    sizes_by_bin = [[lengths[item] for item in items] for items in bins]
    swap_candidates = [
        (
            sum(sizes),
            {
                sum(subset)
                for count in range(3)
                for subset in combinations(sizes, count)
            },
        )
        for sizes in sizes_by_bin
    ]
    assert all(0 < fill <= 40 for fill, _ in swap_candidates)
    for (fill, subset_sums), (other_fill, other_subset_sums) in permutations(
        swap_candidates, 2
    ):
        assert not any(
            max(fill, other_fill) < fill + added - removed <= 40
            for removed in subset_sums
            for added in other_subset_sums
        )


def test_repacks_underfilled_bins_across_pools(spark, scattered):
    pieces_df = add_conflicting_columns(
        spark.range(4000).selectExpr("1 + pmod(hash(id), 60) AS length", "7 AS offset")
    )
    packed_pdf = pack_pieces(pieces_df, capacity=100, pool_size=200).toPandas()
    assert_contiguous_packing(packed_pdf, 100)
    assert len(packed_pdf) == 4000 and set(packed_pdf["item"]) == {"item"}
    assert (
        packed_pdf.sequence_id.nunique() <= math.ceil(packed_pdf.length.sum() / 100) + 3
    )


def test_invalid_lengths_get_null_offsets(spark):
    packed_rows = pack_pieces(
        spark.createDataFrame([(None,), (0,), (11,), (10,), (4,)], "length int"), 10
    ).collect()
    assert {row.length: row.offset for row in packed_rows} == {
        None: None,
        0: None,
        11: None,
        10: 0,
        4: 0,
    }


def test_packing_plan_splits_edge_case_documents(spark):
    rows = [(1, None), (2, ""), (None, "no id"), (3, "twice"), (3, "twice")]
    rows += [(size, " a" * size) for size in (1022, 1023, 1024, 2047, 300_000)]
    plan_df = jobs.build_packing_plan(documents(spark, rows))
    assert Counter(row[:5] for row in plan_df.collect()) == expected_pieces(rows)
    assert_contiguous_packing(plan_df.toPandas(), 1024)
    assert jobs.build_packing_plan(documents(spark, [])).collect() == []


def test_assembled_sequences_contain_piece_token_ids(spark):
    texts = {i: " word" * i for i in range(7)}
    pieces_df = tokenize_and_split(
        documents(spark, texts.items()), default_tokenizer_path(), capacity=7
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    sequences = assemble_sequences(pack_pieces(pieces_df, 7)).collect()
    assert len(sequences) == 4
    for sequence in sequences:
        for doc_id, ids in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.ids, TOKEN_DTYPE), sequence.offsets[1:]),
        ):
            assert (tokenizer.decode(ids[:-1]), ids[-1]) == (texts.pop(doc_id), 2)
    assert not texts


def test_packs_corpus_with_near_full_utilisation(spark, data_dir):
    packed_pdf = jobs.packed_sequences(spark, data_dir).toPandas()
    rows = read(data_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    assert Counter(
        row[:5] for row in packed_pdf.itertuples(index=False)
    ) == expected_pieces(rows)
    assert_contiguous_packing(packed_pdf, 1024)
    assert packed_pdf.sequence_id.nunique() <= 1.005 * packed_pdf.length.sum() / 1024


def test_written_sequences_match_packing_plan(spark, tiny_dir, tmp_path):
    plan = jobs.packed_sequences(spark, tiny_dir, output=tmp_path).collect()
    sequences = dict(
        Output(spark, tmp_path)
        .current()
        .read("sequences")
        .select("sequence_id", "ids")
        .collect()
    )
    assert sum(map(len, sequences.values())) == 4 * sum(piece.length for piece in plan)
    for piece in plan:
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )
