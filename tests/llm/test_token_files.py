"""Range coding and token files: exact round trips."""
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import range_coding, token_files


@pytest.mark.parametrize("count, symbols", [(1, 1), (70, 3), (5000, 50_000), (400_000, 900)])
def test_blocks_decode_from_every_checkpoint(count, symbols):
    draw = np.random.default_rng(count)
    ids = np.minimum(draw.exponential(symbols / 5, count), symbols - 1).astype(np.uint32)
    frequency = range_coding.frequencies(np.bincount(ids))
    assert int(frequency.sum()) == 1 << range_coding.PRECISION and (frequency[ids] > 0).all()
    table = range_coding.Table(frequency)
    block = range_coding.encode(ids, table)
    assert (range_coding.decode(block, table) == ids).all()
    first = (len(block["places"]) - 1) * range_coding.CHECKPOINT_ROWS * block["lanes"]
    assert (range_coding.decode_from(block, table, len(block["places"]) - 1) == ids[first:]).all()
    with pytest.raises(ValueError):
        range_coding.decode(block | {"checksum": block["checksum"] ^ 1}, table)


def test_files_hold_all_ids_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 50)
    texts = {5: "Hello  world\n again", 1: None, 9: "", 3: "a<|endoftext|> b", 2: "naïve café " * 90, -4: " \n x  <|endoftext|>"}
    docs = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, start int")
    token_files.write_token_files(docs, f"{scratch}/ids", partitions=3)
    found = {row.doc_id: row for row in token_files.read_token_files(spark, f"{scratch}/ids", with_ids=True).collect()}
    tokenizer, start = Tokenizer.from_file(f"{token_files.os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"), 0
    for doc_id in sorted(texts):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(docs.limit(0), f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
