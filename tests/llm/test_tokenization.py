import random
import struct
import tracemalloc
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from issueclock.llm import queries, tokenization
from issueclock.llm.piece_model import PieceModel
from issueclock.llm.tokenization import BatchCodec, decode, default_model_path, encode
from tests.llm.support import documents, generate_text
from tests.support import create_df, read_rows, values

# Protobuf merges duplicate message fields, so appending these bytes overrides individual model settings.
SQUEEZING_SPACES = b"\x1a\x02\x20\x01"
WITHOUT_PREFIX = b"\x1a\x02\x18\x00"
ESCAPE_WHITESPACE_SPEC = b"\x1a\x04\x18\x01\x28\x01"
BYTE_FALLBACK_SPEC = b"\x12\x03\x98\x02\x01"
FRAGMENTS = [
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    " ",
    "  ",
    "\n",
    "\t",
    "\0",
    "1234",
    "🙂",
    "漢字",
]
FRAGMENTS += ["the", "t", "h", "e", "r", "[SEP]"]


@pytest.fixture(scope="module")
def content():
    return Path(default_model_path()).read_bytes()


@pytest.fixture(scope="module")
def original(content):
    return SentencePieceProcessor(model_proto=content)


def make_unigram_model(*extra_pieces, byte_fallback):
    """Build a serialized unigram model with a small synthetic vocabulary and no tied scores."""
    normal_pieces = [
        *extra_pieces,
        "▁the",
        "her",
        "▁t",
        "th",
        "he",
        "er",
        "re",
        "▁",
        *"ther<>/sunk0x41",
    ]
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("[SEP]", 0, 4)]
    pieces += [
        (text, -5 - (idx + 2) ** 0.37, 1) for idx, text in enumerate(normal_pieces)
    ]
    pieces += [(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)]
    records = [
        struct.pack(
            f"<BB{len(encoded)}sBfBB",
            10,
            len(encoded),
            encoded,
            21,
            score,
            24,
            piece_type,
        )
        for text, score, piece_type in pieces
        if (encoded := text.encode())
    ]
    content = b"".join(bytes([10, len(record)]) + record for record in records)
    return content + BYTE_FALLBACK_SPEC * byte_fallback


@pytest.fixture(
    scope="module", params=["given", "squeezing", "no prefix", "unigram", "no bytes"]
)
def both(content, request):
    model_proto = {
        "given": content,
        "squeezing": content + SQUEEZING_SPACES,
        "no prefix": content + WITHOUT_PREFIX,
        "unigram": make_unigram_model(byte_fallback=True),
        "no bytes": make_unigram_model("e▁t", byte_fallback=False),
    }[request.param]
    return BatchCodec(PieceModel.parse(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS)
        | st.text(st.characters(codec="utf-8", exclude_characters="▁"))
    )
)
def test_converted_tokenizer_matches_sentencepiece(both, fragments):
    (codec, reference), text = both, "".join(fragments)
    ids = reference.encode(text)
    assert codec.tokenizer.encode(text).ids == ids
    assert codec.encode([text, *fragments]).to_pylist() == reference.encode(
        [text, *fragments]
    )
    assert codec.decode([ids]) == [reference.decode(ids)]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf"])
def test_character_map_normalization_matches_sentencepiece(content, rule):
    model_proto = (
        content + SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    )
    model_proto += ESCAPE_WHITESPACE_SPEC
    model = PieceModel.parse(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "Ｆｕｌｌ　ｗｉｄｔｈ",
        "ﬁve ½ ㎞²",
        "Cafe\u0301\tand\nmore",
        "a\u200bb\x01c",
        "",
        " ㈱ ",
    ]
    assert model.character_map
    assert BatchCodec(model).encode(texts).to_pylist() == reference.encode(texts)


def test_consecutive_spaces_match_sentencepiece_despite_tied_scores(content, original):
    codec = BatchCodec(PieceModel.parse(content))
    for count in range(100):
        for text in (
            " " * count,
            f"a{' ' * count}the",
            f"\n{' ' * count}🙂{' ' * (count // 3)}x",
        ):
            assert codec.encode([text]).to_pylist() == original.encode([text])


def test_repeated_words_are_tokenized_once_regardless_of_delimiter(content, original):
    # Synthetic text without spaces, so word boundaries come from punctuation and script changes.
    rng = random.Random(1)
    fragments = ["river,", "river。", "stone\n", "(stone)", "漢", "字"]
    texts = ["".join(rng.choices(fragments, k=500)) for _ in range(20)]
    codec = BatchCodec(PieceModel.parse(content))
    codec.word_tokenizer = Mock(wraps=codec.word_tokenizer)
    assert codec.encode(texts).to_pylist() == original.encode(texts)
    calls = codec.word_tokenizer.encode_batch_fast.call_args_list
    assert sum(len(line) for call in calls for line in call.args[0]) < 500


@settings(deadline=None, max_examples=200)
@given(st.data())
def test_decoding_arbitrary_ids_matches_converted_tokenizer(both, data):
    codec, reference = both
    valid_ids = st.integers(0, len(reference) - 1)
    sequences = data.draw(
        st.lists(st.lists(valid_ids | valid_ids.map(lambda token_id: token_id % 259)))
    )
    assert codec.decode(sequences) == codec.tokenizer.decode_batch(
        sequences, skip_special_tokens=False
    )


@pytest.mark.parametrize("ending", [b"\x12\x02\x18\x03", b"\x12\x09", b"\x80"])
def test_rejects_unsupported_and_malformed_models(content, ending):
    with pytest.raises(ValueError):
        PieceModel.parse(content + ending)


def test_query_matches_sentencepiece_and_round_trips(spark, data_root, original):
    data_dir = f"{data_root}/sf0.001"
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")
    )
    result = decode(queries.sentencepiece_tokens(spark, data_dir))
    assert values(
        result, "doc_id", "text", "token_ids", "matches_sentencepiece", "round_trips"
    ) == [(doc_id, text, original.encode(text), True, True) for doc_id, text in rows]


def test_encode_handles_edge_case_documents(spark, original):
    long_text = generate_text("long", 80_000)
    rows = [(None, "a▁b"), (1, None), (2, ""), (2, ""), (3, long_text)]
    encoded = encode(documents(spark, rows).withColumn("n_tokens", lit("old")))
    assert values(
        encoded, "doc_id", "n_tokens", "matches_sentencepiece", "round_trips"
    ) == [
        (None, 2, True, False),
        (1, None, None, None),
        (2, 0, True, True),
        (2, 0, True, True),
        (3, len(original.encode(long_text)), True, True),
    ]
    assert encode(documents(spark, [])).collect() == []


def test_encode_udf_bounds_peak_memory_and_releases_unused_buffers(spark, monkeypatch):
    for name in ("F", "with_fields"):
        monkeypatch.setattr(tokenization, name, Mock())
    encode(documents(spark, []))
    encode_udf = tokenization.F.arrow_udf.return_value.call_args.args[0]
    pool = Mock(wraps=pa.system_memory_pool())
    monkeypatch.setattr(pa, "system_memory_pool", lambda: pool)
    texts = pa.array([generate_text(seed, 500) for seed in range(1000)])

    tracemalloc.start()
    try:
        for batch in encode_udf(iter([texts])):
            assert batch.field("matches_sentencepiece").true_count == len(batch)
            pool.reset_mock()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 6 * texts.nbytes
    pool.release_unused.assert_called()


def test_decode_handles_edge_case_token_ids(spark, original):
    sequences = [
        None,
        [],
        [1, *original.encode("Hi"), 2],
        [32_000],
        [-1],
        [None],
        [0],
        [3 + 0xC3],
    ]
    decoded = decode(
        create_df(spark, "id int, token_ids array<int>", list(enumerate(sequences)))
    )
    assert [text for _, text in values(decoded, "id", "text")] == [
        None,
        "",
        "Hi",
        None,
        None,
        None,
        "⁇ ",
        "�",
    ]
