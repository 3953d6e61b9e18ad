import os

import numpy as np
from odd_rows import documents, empty
from tokenizers import Tokenizer

from trendlake.llm.bpe import ChunkEncoder, chunk_ends, encode_documents
from trendlake.llm.token_counts import count_tokens
from trendlake.llm.tokens import default_tokenizer

# Made up to hit the seams: runs of white space, contractions, special strings and characters of many bytes.
ODD = ["  two  spaces \n\n and\tmore \r\n", "it's they'll we'Re '", "a<|endoftext|> b <|endoftext|>", "x  y  z᠎ q\u0085 r\x1c s",
       "🎉 🎉🎉  漢字 かな​ x", "1,234.5 %% -- $$$ a.b", " ", "\n", "nospace" * 400, "ab " * 3000 + "  " * 700, "é" * 5000]


def texts(spark):
    return documents(spark, *ODD, " ".join(ODD), "".join(ODD) * 3)


def test_counts_and_ids_equal_those_of_the_library(spark):
    library = Tokenizer.from_file(default_tokenizer())
    for r in count_tokens(texts(spark)).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
    for r in encode_documents(texts(spark)).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False) == (r.text or "")


def test_shared_passages_are_cut_alike():
    shared = " ".join(f"word{i * i}" for i in range(2000)).encode()
    a, b = b"start " + shared, b"another beginning, longer, " + shared
    ends = [{len(x) - e for e in chunk_ends(x)} for x in (a, b)]
    assert len(ends[0] & ends[1]) > 0.9 * len(ends[0]) > 10
    encoder = ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode(a.decode())
    known = len(encoder.young)
    encoder.encode(b.decode())
    assert len(encoder.young) <= known + 3


def test_empty_tables(spark):
    assert count_tokens(empty(spark)).collect() == [] == encode_documents(empty(spark)).collect()
