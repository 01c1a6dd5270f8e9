from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, generate_text, with_edge_case_rows
from wattloom.llm import queries
from wattloom.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from wattloom.llm.support.storage import get_tokenizer_path
from wattloom.llm.token_store import read_tokens, write_tokens


def serialize_ids(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    writer = PlaneWriter(stream := pa.BufferOutputStream(), layout)
    for batch in np.array_split(ids, 3):
        writer.append(batch)
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("by_bit", [False, True])
@pytest.mark.parametrize(
    ("id_bits", "count"), [(1, 0), (9, 100), (16, 1_001), (17, 99), (32, 450)]
)
def test_range_reads_return_written_ids(by_bit, id_bits, count):
    ids = np.random.default_rng(0).integers(0, 1 << id_bits, count)
    reader = PlaneReader(
        pa.BufferReader(serialize_ids(ids, PlaneLayout(id_bits, by_bit, chunk_ids=100)))
    )
    for start, end in [(0, count), (count // 3, count // 2), (count, count)]:
        assert reader.read(start, end - start).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(count, 1)


def test_corruption_is_detected_and_isolated_to_one_chunk():
    ids = np.random.default_rng(0).integers(0, 1 << 16, 300)
    # Deliberately corrupt the first chunk by flipping one bit.
    data = bytearray(serialize_ids(ids, PlaneLayout(chunk_ids=100)))
    data[40] ^= 1
    reader = PlaneReader(pa.BufferReader(data))
    assert reader.read(100, 200).tolist() == ids[100:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(data[:-1]))
    with pytest.raises(ValueError, match="fit"):
        serialize_ids(ids, PlaneLayout(id_bits=8))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_stored_ids_match_tokenizer_in_document_order(
    spark, rng, tmp_path, name, by_word
):
    rows = with_edge_case_rows(
        [
            *(generate_text(rng, rng.randrange(200)) for _ in range(80)),
            generate_text(rng, 30_000),
            "x" * 5_000,
        ]
    )
    rng.shuffle(rows)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = make_documents_df(session, rows, "file offset ids")
    store_dir = str(tmp_path)
    tokenizer_path = get_tokenizer_path(name)

    write_tokens(
        docs_df,
        store_dir,
        tokenizer_path,
        1,
        by_word=by_word,
        by_bit=not by_word,
        chunk_ids=1_000,
    )
    (tmp_path / "ids" / "00000000-0.planes").open("ab").close()
    stored = sorted(read_tokens(spark, store_dir).collect(), key=lambda row: row.start)

    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [
        (doc_id, (*encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text in rows
    ]
    assert len(list((tmp_path / "ids").iterdir())) > 2
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored) == Counter(expected)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )
    assert read_tokens(spark, store_dir, where="doc_id = 7").collect() == [
        row for row in stored if row.doc_id == 7
    ]
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, store_dir, tokenizer_path, 1)


def test_rejects_incompatible_tokenizer_and_accepts_empty_input(spark, tmp_path):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        write_tokens(
            make_documents_df(spark, []), str(tmp_path), tokenizer_path, 1, by_word=True
        )
    write_tokens(make_documents_df(spark, []), str(tmp_path), tokenizer_path, 1)
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_stored_token_ids_query_returns_expected_checksums(spark, tables):
    encode = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER)).encode
    expected = []
    start = 0
    for row in (
        queries.read_table(spark, tables, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*encode(row.text, add_special_tokens=False).ids, 1], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, tables).collect()))
        == expected
    )
