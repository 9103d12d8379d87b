import os
import random

import pytest
import sentencepiece

from roofline.llm.pieces import BLANK, PieceModel, encoded
from tests.llm.corpora import ODD, documents, words

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a SentencePiece model in TOKENIZER_DIR")


def test_ids_equal_the_models_own_encoder():
    with open(MODEL, "rb") as file:
        pieces = PieceModel(file.read())
    own = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    pick = random.Random(11)
    texts = [t for t in ODD if t] + [words(k, 40, "aeinrst,.'(2é\n") for k in range(40)] + [" " * 70 + "x", "ab" * 400]
    texts += ["".join(pick.choice("ab theing  \n.,<>09日") for _ in range(200)) for _ in range(100)]
    for text in texts:
        ids = own.encode(text)
        assert pieces.encode(text) == ids
        assert [k for part in pieces.search(BLANK + text.replace(" ", BLANK)) for k in part] == ids
        assert pieces.decode(ids) == text


def test_window_gives_ids_out_before_the_text_ends():
    with open(MODEL, "rb") as file:
        pieces = PieceModel(file.read())
    parts = list(pieces.search("thequickbrown" * 200))
    assert len(parts) > 10 and max(map(len, parts)) < 200


def test_each_new_word_is_searched_once():
    with open(MODEL, "rb") as file:
        pieces = PieceModel(file.read())
    searched, search = [], pieces.search
    pieces.search = lambda text: searched.append(text) or search(text)
    pieces.encode("one two one " + "long" * 20)
    pieces.encode("two one three")
    assert searched == [BLANK + word for word in ("one", "two", "long" * 20, "three")]


def test_odd_rows(spark):
    found = encoded(documents(spark, ODD), MODEL).orderBy("doc_id").collect()
    assert found[0].ids is None and found[0].round_trip is None and found[0].n_ids == 0
    assert found[1].ids == [] and all(r.round_trip for r in found[1:])
