"""Secret scanning against the plain patterns, and its tests of randomness.

All secrets here are made up for the test.
"""

import random
import re
import string

from pyspark.sql import functions as F

from zoneflow.llm.secret_scan import find_secrets, redact_secrets, redact_text, secret_spans

NAMES = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_spans(text):
    found = [("assign", *m.span()) for m in NAMES.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_known_forms_equal_plain_patterns():
    rng = random.Random(6)
    parts = ["password", "ToKen", "api_key", "APIKEY", " = ", ":", "'", '"', "abc", "x" * 7, "AKIA", "A1B2C3D4E5F6G7H8",
             "deadbeef" * 3, "0123", "é", " ", "\n", "secret", "ſecret=", "=ab"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=12))
        assert [s for s in find_secrets(text) if s[0] != "random"] == plain_spans(text), text


def test_random_strings_are_told_from_ordinary_ones():
    rng = random.Random(7)
    base64 = string.ascii_letters + string.digits + "+/"
    secrets = ["".join(rng.choices(base64, k=40)) for _ in range(300)]
    found = [bool(find_secrets(f"see {s} there")) for s in secrets]
    assert sum(found) > 280
    ordinary = ["internationalization_of_everything", "https/www/example/path/to/some/page", "THISISALLINUPPERCASELETTERS",
                "12345678901234567890123", "z" * 60, "----------------------------------------", "snake_case_identifier_name"]
    assert not any(find_secrets(f"see {s} there") for s in ordinary)


def test_short_random_strings():
    rng = random.Random(9)
    base32, base64 = string.ascii_uppercase + "234567", string.ascii_letters + string.digits + "+/"
    base36 = string.ascii_lowercase + string.digits
    for alphabet, length in ((base32, 32), (base32, 52), (base64, 22), (base36, 24), (base36, 32), (base36.upper(), 24)):
        secrets = ["".join(rng.choices(alphabet, k=length)) for _ in range(300)]
        assert sum(bool(find_secrets(f"see {s} there")) for s in secrets) > 280
    ordinary = ["INTERNATIONALCUSTOMERSERVICE", "ANNUALREPORTOFTHEDEPARTMENT2345", "getUserAccountByName", "ORDER234567234567234567",
                "getUserAccountByNameAndId2", "watch/Video2019HDFullMovieEnglish", "TestGroupbyColumnIndexNameLost",
                "checkpartitionboundaries2", "FileAlreadyExistsException"]
    assert not any(find_secrets(f"see {s} there") for s in ordinary)


def test_columns(spark):
    key = "AKIA" + "Q7" * 10
    rows = [(1, None), (2, ""), (3, f"é id {key} token='abcdef1' end"), (4, "word " * 50_000)]
    frame = spark.createDataFrame(rows, "doc_id int, text string").select(
        "doc_id", secret_spans(F.col("text")).alias("spans"), redact_secrets(F.col("text")).alias("clean"))
    found = {r.doc_id: r for r in frame.collect()}
    assert [tuple(s) for s in found[3].spans] == [("access", 5, 29), ("assign", 30, 44)]
    assert found[3].clean == "é id [secret] [secret]' end"
    assert found[1].spans == found[2].spans == found[4].spans == []
    assert found[1].clean is None and found[4].clean == "word " * 50_000
    assert redact_text("nothing here") == "nothing here"
