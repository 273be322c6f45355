import json
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wellcast.llm.tokenizing import _PipelineEncoder, vocabulary_path

TEXT_FRAGMENTS = [
    *map(chr, range(256)),
    *"     ..,,!İΣ\u0301",
    "'s",
    "'LL",
    "Word",
    "<|endoftext|>",
]
NFD_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFD"}, {"type": "Lowercase"}],
}


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"normalizer": NFD_LOWERCASE_NORMALIZER},
    ],
)
def test_cached_word_encoding_matches_full_text_encoding(changes, kind):
    config = json.loads(Path(vocabulary_path("word_bpe_49k.json")).read_text("utf-8"))
    config_json = json.dumps(config | changes)
    rng = random.Random(0)
    # Synthetic strings that mix every Latin-1 character with letters, marks and special tokens.
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(8000)
    ]
    encoder = _PipelineEncoder(config_json)
    for warmup_batch in ([], [""], texts[::3], texts[::3]):
        encoder.encode(pa.array(warmup_batch, kind))
    ids, offsets = encoder.encode(pa.array(texts, kind))
    reference = Tokenizer.from_str(config_json)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected
