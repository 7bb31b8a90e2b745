import re

from reelrank.llm.surrogates import _luhn, assign_surrogates, replace_private
from pyspark.sql import functions as F

# Made-up personal data.
TEXT = ("Ann@Corp.example, ann@corp.example; +1 (017) 555-7713 or +1-017-555-7713. Mrs. Анна Петрова. "
        "Card 4111 1111 1111 1111, order 4111 1111 1111 1112, host 10.20.30.40. password=hunter2abc")


def test_mentions_keep_kind_layout_and_coreference(spark):
    docs = spark.createDataFrame([(1, TEXT, 5), (2, "nothing 123 here", 5), (3, None, 5), (4, "", 5), (1, TEXT, 5)],
                                 "doc_id bigint, text string, n_private int")
    rows = replace_private(docs, "key").orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_private) for r in rows] == [(1, 8), (1, 8), (2, 0), (3, 0), (4, 0)]
    assert [r.text for r in rows[2:]] == ["nothing 123 here", None, ""]
    new = rows[0].text
    for real in ("corp", "555-7713", "Петрова", "4111 1111 1111 1111", "10.20.30.40", "hunter2abc"):
        assert real not in new
    assert "4111 1111 1111 1112" in new and "password=" in new
    mails, phones = re.findall(r"\S+@\S+\.example", new), re.findall(r"\+1[ -]\(?(\d{3})\)?[ -](\d{3})-(\d{4})", new)
    assert mails[0] == mails[1] and len(phones) == 2 and phones[0] == phones[1]
    assert re.search(r"Mrs\. (Анна|Вера|Елена|Ирина|Мария|Нина|Ольга|София) [А-Я][а-я]+\.", new)
    card = re.search(r"Card ([\d ]{19})", new)[1].replace(" ", "")
    assert spark.range(1).select(_luhn(F.lit(card))).first()[0] == 0


def test_no_two_entities_share_a_surrogate(spark):
    """Three-digit numbers are so few that many draws clash."""
    real = spark.range(100, 400).selectExpr("'ssn' kind", "cast(id as string) plain")
    rows = assign_surrogates(real, "key").collect()
    assert len({r.plain for r in rows}) == len({r.surrogate for r in rows}) == 300
    assert not {r.plain for r in rows} & {r.surrogate for r in rows}


def test_surrogates_grow_when_all_short_ones_are_real(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(f"mail {a}@{b}.com now",) for a in letters for b in letters]
    got = [r.text.split()[1] for r in replace_private(spark.createDataFrame(rows, "text string"), "key").collect()]
    assert len(set(got)) == len(rows) and not {f"mail {m} now" for m in got} & {r[0] for r in rows}


def test_long_texts_without_a_break(spark):
    """Made-up addresses without an end: many labels, many dots before the sign, many signs."""
    rows = [("a@b" + ".c" * 20_000,), ("a." * 20_000 + "b@c.com",), ("a@" * 20_000,), ("1-" * 20_000,), ("password=" + "x" * 100_000,)]
    got = replace_private(spark.createDataFrame(rows, "text string"), "key").collect()
    assert len(got) == 5 and not any(r.text == rows[0][0] for r in got)


def test_a_person_keeps_one_name(spark):
    """Made-up people: with and without title and given name, in the genitive, and a relative."""
    text = ("Mrs. Anna Petrova met Dr. Petrova's son. Anna Petrova and Mr. Ivan Petrova left; Petrova-Lee stayed. "
            "Prof. Dr. O'Brien too. The secret: everything he knew.")
    rows = replace_private(spark.createDataFrame([(text,), ("Petrova is a town.",)], "text string"), "key").collect()
    new = next(r.text for r in rows if r.n_private)
    found = re.fullmatch(r"Mrs\. (\S+) (\S+) met Dr\. (\S+)'s son\. (\S+) (\S+) and Mr\. (\S+) (\S+) left; Petrova-Lee stayed\. "
                         r"Prof\. Dr\. (\S+) too\. The secret: everything he knew\.", new)
    anna, *surnames = found[1], found[2], found[3], found[5], found[7]
    assert len(set(surnames)) == 1 and surnames[0] != "Petrova" and anna == found[4] != "Anna"
    assert found[6] not in ("Ivan", anna) and found[8] != "O'Brien" and found[8][1] == "'"
    assert "Petrova is a town." in [r.text for r in rows]
