import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents, prose
from txrisk.llm.jobs import tokenizer_file
from txrisk.llm.piece_codec import decode_documents, encode_documents
from txrisk.llm.token_counts import token_counts
from txrisk.llm.token_files import token_file_index

TEXTS = ODD_TEXTS + ["a  b\n c", "\n\n a\n", " ", "<s> </s> <unk> <|endoftext|> <|ENDOFTEXT|>", "ﬁ Ａ é　x", "▁x▁▁ y",
                     "It's. I'D, 'S. É, x.", "İstanbul ΣΑΣ, 12 3."] + [" ".join(prose(i, 50)) for i in range(40)]


@pytest.fixture(scope="module")
def pieces():
    data = tokenizer_file("piece_bpe_32k.model")
    return data, SentencePieceProcessor(model_proto=data)


def test_counts_equal_whole_text_encoding(spark, pieces):
    rows = token_counts(documents(spark, TEXTS, extra=True), pieces[0], limit=100).collect()
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows}
    sizes = [len(pieces[1].encode(t or "")) for t in TEXTS]
    assert got == {i: (len((t or "").encode()), n, n > 100) for i, (t, n) in enumerate(zip(TEXTS, sizes))}


def test_codec_matches_library_and_decodes(spark, pieces):
    encoded = encode_documents(documents(spark, TEXTS), pieces[0])
    rows = encoded.collect()
    assert {r.doc_id: r.ids for r in rows} == {i: pieces[1].encode(t or "") for i, t in enumerate(TEXTS)}
    assert all(r.same_ids and r.same_text for r in rows)
    back = {r.doc_id: r.text for r in decode_documents(encoded, pieces[0]).collect()}
    assert back == {i: (t or "").replace("▁", " ") for i, t in enumerate(TEXTS)}


def test_files_hold_the_ids_in_document_order(spark):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    tokenizer, start, want = Tokenizer.from_str(definition), 0, []
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_file_index(documents(spark, TEXTS).repartition(5), definition, end_id=2).collect()
    assert sorted(map(tuple, got)) == want


def test_empty_tables(spark, pieces):
    none = documents(spark, [])
    assert token_counts(none, pieces[0]).count() == encode_documents(none, pieces[0]).count() == 0
    assert token_file_index(none, tokenizer_file("word_bpe_49k.json").decode(), 2).count() == 0
