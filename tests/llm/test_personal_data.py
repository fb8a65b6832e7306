import random
import re
from hashlib import sha256

from heatgrid.llm.personal_data import (
    KINDS, document_personal_data, mask_personal_data, personal_data, right_check_digit, with_personal_data)

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def digits(text):
    return [int(c) for c in text if c.isdigit()]


def luhn(text):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits(text)))) % 10 == 0


def by_search(text):
    """The four common kinds, found by searching the whole text for each form."""
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m[0])) <= 19 and luhn(m[0])]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]


def test_common_kinds_match_a_search_of_the_whole_text():
    draw = random.Random(5)
    pieces = ["a", "b.c", "@", ".", "-", " ", "+", "(", ")", "7", "12", "255", "256", "0", "é", "%", "x@y.zz",
              "1.2.3.4", "4111 1111 1111 1111", "+49 30 1234567", "\n", "token"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 14)))
        assert [s for s in personal_data(text) if s[0] in KINDS[:4]] == by_search(text), text


def test_announced_items_need_their_form():
    # Made-up credentials and numbers.
    texts = {
        "see https://ann:pw1@host.example/x": [("login", "ann:pw1@host.example")],
        "IBAN: GB82 WEST 1234 5698 7654 32 AND MORE": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "IBAN GB83 WEST 1234 5698 7654 32": [],
        "Account no. 12345678, thanks": [("account", "12345678")],
        "an account of 12345678 words": [],
        'token = "1eb9c654e721b4f812088970e66a6345cee33dd6"': [("secret", "1eb9c654e721b4f812088970e66a6345cee33dd6")],
        "token = abcdefghijklmnopqrstuvwxyz": [], "tokens: 1eb9c654e721b4f812": [],
        "http://example.com/a:b": [],
    }
    for text, expected in texts.items():
        assert [(k, text[a:b]) for k, a, b in personal_data(text) if k in KINDS[4:]] == expected, text


def test_long_and_odd_texts():
    assert personal_data(None) == personal_data("") == []
    assert personal_data("1" * 200_000) == []
    assert personal_data("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]
    assert personal_data("a@" * 100_000) == []
    assert personal_data("𝒳 a@b.c") == [("email", 2, 7)]
    assert right_check_digit("4111111111111111") and not right_check_digit("4111111111111112")


def test_spans_and_masks_of_documents(spark, odd_documents):
    docs = odd_documents.selectExpr("*", "1 as personal_data")
    found = with_personal_data(docs)
    assert found.columns == docs.columns and found.count() == 9
    assert all(not r.personal_data for r in found.collect())
    df = spark.createDataFrame([("to ann@example.com, 10.0.0.1",), (None,)], "text string")  # made-up address
    assert [r.text for r in mask_personal_data(df).collect()] == ["to <email>, <ip>", None]


def test_places_of_stored_documents(documents, tmp_path):
    text = "ann@example.com or bob@example.com from 10.0.0.1, token: 1eb9c654e721b4f81208"  # made-up items
    documents([(1, text, "en", "a", 0), (2, None, "en", "a", 0)]).write.parquet(f"{tmp_path}/documents.parquet")
    first, second = document_personal_data(documents([]).sparkSession, str(tmp_path)).orderBy("doc_id").collect()
    places = "email:0:15,email:19:34,ip:40:48"
    assert first.spans == f"{places},secret:57:77"
    assert first[1:6] == (2, 1, 0, 0, sha256(places.encode()).hexdigest())
    assert second[1:] == (0, 0, 0, 0, sha256(b"").hexdigest(), "")
