"""Secret spans on made-up credentials; none of the strings below is real."""

import hashlib

from eventide.llm import secrets

RANDOM = "q7Zk0PxVb2NwLr9TgYdE4sHu"  # made up
CASES = {
    1: ("my password = 'abcd1234' ok", ["assign:3:23"]),
    2: ("secret: token = \"abcdefgh1\"", []),
    3: ("API_KEY:Zz/+_.-9 é AKIAABCDEFGHIJKL AKIASHORT", ["assign:0:16", "access:19:35"]),
    4: ("x" + "0af9" * 8 + "z " + "0af9" * 4, ["hex:1:33"]),
    5: ("TOKEN=" + "ab12" * 10, ["assign:0:46", "hex:6:46"]),
    6: (f"é see {RANDOM} there", ["random:6:30"]),
    7: ("id 123e4567-e89b-12d3-a456-426614174000 and 00112233445566778899001122", []),
    8: ("internationalization-of-documentation2 password:short", []),
    9: (None, []),
    10: ("", []),
    11: ("\u017fecret=abcdefghij to\u212aen=abcdefghij", []),
}


def test_spans_masks_and_digest(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in CASES.items()], "doc_id long, text string, found string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for row in secrets.secret_spans(spark, str(tmp_path)).collect():
        expected = CASES[row.doc_id][1]
        base = ",".join(s for s in expected if not s.startswith("random"))
        assert row.spans == ",".join(expected), row
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    clean = {r.doc_id: r.clean for r in secrets.find_secrets(docs, mask=True).collect()}
    assert clean[1] == "my [SECRET]' ok" and clean[5] == "[SECRET]" and clean[6] == "é see [SECRET] there"
    assert clean[8] == CASES[8][0] and clean[9] == ""
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_readable_text_around_a_key_does_not_hide_it(spark):
    base64 = "wJ4lrXUtnF3MI/K7MD9NG/bPxRf2iCY8XqZpL0vKdT"  # made up
    words = ("com/services/applications/production/credentials/", "com/customers/documents/download/", "productionCredentials_")
    texts = [(w + key + end, key) for w in words for key in (RANDOM, base64) for end in ("", "/download/documents")]
    texts += [(t, None) for t in ("com/watch/2019/11/23/a1-b2", "com/items/123e4567-e89b-12d3-a456-426614174000/reviews", "files/uploads/2019/11/IMG_1234-300x200")]
    docs = spark.createDataFrame([(i, f"see {t} there") for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    clean = {r.doc_id: r.clean for r in secrets.find_secrets(docs, mask=True).collect()}
    assert clean == {i: f"see {t.replace(key, secrets.MASK) if key else t} there" for i, (t, key) in enumerate(texts)}
