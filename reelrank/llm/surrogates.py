"""Personal data replaced by surrogates, with column expressions only.

Each mention has a kind and a plain form (an e-mail address in lower case, a phone
number's digits), so differently written mentions of one entity share a surrogate.  The
surrogate comes from a keyed hash and keeps the kind, script, letter case, gender of a
title and layout.  Surrogates are checked against each other and against all real entities,
and drawn again until no two entities share one.

Given names and surnames are entities of their own, so a person keeps one name however it is
put, and is also found without a title further on in the document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import stored

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Mademoiselle|Señora|Sra|Г-жа"
_TITLE = rf"(?:(?:Mr|Herr|Monsieur|Señor|Г-н|Dr|Prof|{_FEMALE})\.? ){{1,3}}+"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}-]+"
_LABEL = r"(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?"

#: What is looked for, in order of precedence where two begin at the same place.  Repeated groups are bounded,
#: as each repeat takes a call in Java; a domain has 127 labels at most.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,512}+@[\p{L}\p{N}-]{1,512}+(?:\.[\p{L}\p{N}-]++){1,126}",
    "secret": rf"(?<!\p{{L}})(?i:{_LABEL})(?:(?<!:\s)|(?=\S*[^\p{{L}}\s.,;:!?]))[^\s\"',;]{{6,}}",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\d+.-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\d+(])(?:(?:\+?\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4})(?!\d)",
    "name": rf"(?<!\p{{L}}){_TITLE}{_NAME}(?: {_NAME})?",
}
ANY = "|".join(PATTERNS.values())
#: So many characters of a surrogate are drawn.
_DRAWN = 128
#: From this attempt on surrogates grow by a character each time, in case all short ones are taken.
_GROWING = 3
#: Every mention has one of these characters or parts of titles.  Most texts have none, which is quick to tell.
_HINT = "[0-9@=:]"
_TITLE_HINTS = ("Mr", "Ms", "Mme", "Miss", "Madame", "Mademoiselle", "Monsieur", "Herr", "Frau", "Señor", "Sra", "Г-",
                "Dr", "Prof")

_DIGITS = "0123456789"
_LATIN = "abcdefghijklmnopqrstuvwxyz"
_CYRILLIC = "абвгдежзийклмнопрстуфхцчшщыэюя"
_GREEK = "αβγδεζηθικλμνξοπρστυφχψω"
#: Given names by script and gender, of which more are hyphenated at each attempt; surnames are drawn letter by letter.
_GIVEN = {
    ("latin", "f"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    ("latin", "m"): ["Adam", "Daniel", "Felix", "Jonas", "Lucas", "Martin", "Oscar", "Simon"],
    ("cyrillic", "f"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"],
    ("cyrillic", "m"): ["Антон", "Борис", "Иван", "Кирилл", "Олег", "Павел", "Роман", "Юрий"],
}


def _kind(mention: Column) -> Column:
    tests = (F.when(mention.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items())
    return F.coalesce(*tests)


def _only_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _plain(kind: Column, mention: Column) -> Column:
    """The form that all mentions of an entity share.  A name's goes without its title."""
    return (F.when(kind == "email", F.lower(mention))
            .when(kind == "secret", F.regexp_replace(mention, f"^(?i:{_LABEL})", ""))
            .when(kind == "name", F.regexp_replace(mention, f"^{_TITLE}", ""))
            .when(kind == "iban", F.regexp_replace(mention, " ", ""))
            .when(kind == "ip", mention)
            .otherwise(_only_digits(mention)))


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a digit string modulo 10; 0 for a valid card number."""
    def value(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(place % 2 == 0, digit.cast("int")).otherwise(twice - F.when(twice > 9, 9).otherwise(0))
    parts = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    return F.aggregate(F.transform(parts, value), F.lit(0), lambda a, b: a + b) % 10


def _drawn(digest: Column, place: Column) -> Column:
    """A number below 65,536 for each place in a text."""
    return F.conv(F.substring(digest, (place * 3) % 120 + 1, F.lit(4)), 16, 10).cast("int")


def _redrawn(text: Column, digest: Column) -> Column:
    """Every letter and digit replaced by another of its script and case; the rest stays.

    What is drawn for the first ``_DRAWN`` characters of a longer text is repeated to its length.
    """
    start = F.substring(text, 1, _DRAWN)
    hexadecimal = start.rlike("^[0-9a-f]+$")

    def letter(c: Column, place: Column) -> Column:
        def one(alphabet: str) -> Column:
            return F.substring(F.lit(alphabet), _drawn(digest, place) % len(alphabet) + 1, F.lit(1))
        return (F.when(c.rlike(r"\d"), one(_DIGITS)).when(hexadecimal, one("abcdef"))
                .when(c.rlike(r"\p{IsCyrillic}"), F.when(c.rlike(r"\p{Lu}"), F.upper(one(_CYRILLIC))).otherwise(one(_CYRILLIC)))
                .when(c.rlike(r"\p{IsGreek}"), F.when(c.rlike(r"\p{Lu}"), F.upper(one(_GREEK))).otherwise(one(_GREEK)))
                .when(c.rlike(r"\p{IsLatin}"), F.when(c.rlike(r"\p{Lu}"), F.upper(one(_LATIN))).otherwise(one(_LATIN)))
                .otherwise(c))
    new = F.array_join(F.transform(F.split(start, ""), letter), "")
    return F.rpad(new, F.length(text), new)


def _entities(kind: Column, mention: Column, plain: Column) -> Column:
    """What a mention names: (kind, plain) of itself, or those of a person's given name and surname.

    A given name's kind tells the gender of the title; one without a gender counts as male.
    """
    given = F.when(mention.rlike(rf"(?:^|\. |^\p{{L}}+ )(?:{_FEMALE})\b"), "given f").otherwise("given m")
    words = F.split(plain, " ")
    names = F.transform(words, lambda word, i: F.struct(F.when(i == F.size(words) - 1, "surname").otherwise(given).alias("kind"), word.alias("plain")))
    return F.when(kind == "name", names).otherwise(F.array(F.struct(kind.alias("kind"), plain.alias("plain"))))


def _given(kind: Column, plain: Column, digest: Column, attempt: int) -> Column:
    """A given name of the same gender and script, hyphenated from ``attempt`` + 1 names."""
    script = F.when(plain.rlike(r"^\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    return F.coalesce(*[
        F.when((script == s) & (kind == f"given {gender}"), F.concat_ws("-", *(
            F.element_at(F.array(*map(F.lit, names)), _drawn(digest, F.lit(i)) % len(names) + 1) for i in range(attempt + 1))))
        for (s, gender), names in _GIVEN.items()])


def _digest(key: str, kind: Column, text: Column, attempt: int) -> Column:
    return F.sha2(F.concat_ws("\0", F.lit(key), kind, text, F.lit(str(attempt))), 512)


def _more(attempt: int) -> int:
    return max(0, attempt - _GROWING)


def _surrogate(key: str, kind: Column, plain: Column, attempt: int) -> Column:
    """A candidate in plain form from columns ``digest`` and ``fresh``.  Addresses at one domain get a common domain."""
    digest, fresh, more = F.col("digest"), F.col("fresh"), _more(attempt)
    domain = F.regexp_extract(plain, r"@(.*)(\.[^.]*)$", 1)
    body = F.concat(F.substring(plain, 1, 1), F.expr("substring(fresh, 2, length(fresh) - 2)"))
    octets = F.transform(F.array(*map(F.lit, range(4 + more))), lambda i: (_drawn(digest, i) % 254 + 1).cast("string"))
    email = F.concat(_redrawn(F.concat(F.regexp_extract(plain, "^[^@]*", 0), F.lit("a" * more)), digest), F.lit("@"),
                     _redrawn(domain, _digest(key, kind, domain, attempt)), F.regexp_extract(plain, r"\.[^.]*$", 0))
    card = F.concat(body, ((10 - _luhn(F.concat(body, F.lit("0")))) % 10).cast("string"))
    kept = F.when(kind == "iban", 2).when(kind == "phone", 1).otherwise(0)
    return (F.when(kind == "email", email).when(kind == "ip", F.array_join(octets, ".")).when(kind == "card", card)
            .when(kind.startswith("given"), _given(kind, plain, digest, attempt))
            .when(kind == "surname", _redrawn(F.concat(plain, F.lit("a" * more)), digest))
            .otherwise(F.concat(F.substring(plain, F.lit(1), kept), F.substring(fresh, kept + 1, F.length(fresh)))))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``plain``, unlike all others and all real entities.

    Of several entities that draw the same one the first by ``plain`` keeps it; the others,
    and those that draw a real entity, draw again.  After a few attempts surrogates become longer,
    so that there are some left even if the corpus holds every short one.
    """
    pending, assigned, attempt = entities, None, 0
    real = entities.select("kind", F.col("plain").alias("surrogate"))
    while assigned is None or not pending.isEmpty():
        drawn = pending.withColumn("digest", _digest(key, F.col("kind"), F.col("plain"), attempt))
        drawn = drawn.withColumn("fresh", _redrawn(F.concat("plain", F.lit("0" * _more(attempt))), F.col("digest")))
        drawn = stored(drawn.select("kind", "plain", _surrogate(key, F.col("kind"), F.col("plain"), attempt).alias("surrogate")), "drawn")
        taken = real if assigned is None else real.union(assigned.select("kind", "surrogate"))
        won = stored(drawn.groupBy("kind", "surrogate").agg(F.min("plain").alias("plain"))
                     .join(taken, ["kind", "surrogate"], "left_anti").select("kind", "plain", "surrogate"), "surrogates")
        pending = drawn.join(won, ["kind", "plain"], "left_anti").select("kind", "plain")
        assigned = won if assigned is None else assigned.union(won)
        attempt += 1
    return assigned


def _laid_out(kind: Column, mention: Column, surrogate: Column) -> Column:
    """The surrogate written like the mention: same separators, label or title."""
    def place(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(mention, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        return F.when(c.rlike(r"[\p{L}\p{N}]"), F.substring(surrogate, before + 1, F.lit(1))).otherwise(c)
    rest = F.substring(surrogate, F.length(F.regexp_replace(mention, r"[^\p{L}\p{N}]", "")) + 1, F.length(surrogate))
    label = F.regexp_extract(mention, f"^(?i:{_LABEL})", 0)
    title = F.regexp_extract(mention, f"^{_TITLE}", 0)
    return (F.when(kind.isin("email", "ip"), surrogate).when(kind == "secret", F.concat(label, surrogate))
            .when(kind == "name", F.concat(title, surrogate))
            .otherwise(F.concat(F.array_join(F.transform(F.split(mention, ""), place), ""), rest)))


def find_mentions(text: Column) -> Column:
    """All mentions in a text, in order; an empty list for a null text."""
    hinted = reduce(Column.__or__, [text.rlike(_HINT), *map(text.contains, _TITLE_HINTS)])
    return F.when(hinted, F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1))).otherwise(F.array().cast("array<string>"))


def replace_private(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with surrogates in ``text``, and how many mentions were replaced in ``n_private``.

    The same ``key`` gives the same surrogates for the same set of entities.  Digits that are no
    valid card number stay.  Texts without mentions, null ones among them, are returned as
    they are and take no part in any shuffle.  A column already called ``n_private`` is replaced.
    """
    others = [c for c in docs.columns if c != "n_private"]
    body = F.col(text)
    found = docs.select(*others, find_mentions(body).alias("_found"))
    clean = found.where(F.size("_found") == 0).select(*others, F.lit(0).alias("n_private"))
    marked = stored(found.where(F.size("_found") > 0).withColumn("_row", F.monotonically_increasing_id()), "marked")
    mentions = (marked.select("_row", F.explode(F.array_distinct("_found")).alias("mention")).distinct()
                .withColumn("kind", _kind(F.col("mention"))).withColumn("plain", _plain(F.col("kind"), F.col("mention")))
                .where((F.col("kind") != "card") | (_luhn(F.col("plain")) == 0)))
    parts = stored(mentions.select("_row", "mention", F.col("kind").alias("of"), F.posexplode(_entities(F.col("kind"), F.col("mention"), F.col("plain"))))
                   .select("_row", "mention", "of", "pos", "col.kind", "col.plain"), "mentions")
    named = stored(parts.join(assign_surrogates(parts.select("kind", "plain").distinct(), key), ["kind", "plain"]), "named")
    new = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "surrogate"))), lambda p: p["surrogate"]), " ")
    swaps = (named.groupBy("_row", "mention", "of").agg(new.alias("surrogate"))
             .select("_row", "mention", _laid_out(F.col("of"), F.col("mention"), F.col("surrogate")).alias("instead"))
             .groupBy("_row").agg(F.map_from_entries(F.collect_set(F.struct("mention", "instead"))).alias("_swaps")))
    people = (named.where("of = 'name'").groupBy("_row", "plain").agg(F.min("surrogate").alias("surrogate"))
              .groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("plain", "surrogate"))).alias("_people")))
    pieces = F.zip_with(F.split(body, ANY, -1), F.transform("_found", lambda m: F.coalesce(F.col("_swaps")[m], m)),
                        lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    # Between words and what separates them; names of people mentioned with a title are replaced wherever they stand.
    words = F.transform(F.split(F.array_join(pieces, ""), r"(?<=[\p{L}-])(?![\p{L}-])|(?<![\p{L}-])(?=[\p{L}-])"),
                        lambda word: F.coalesce(F.col("_people")[word], word))
    replaced = F.when(F.col("_people").isNull(), F.array_join(pieces, "")).otherwise(F.array_join(words, ""))
    swapped = (marked.join(swaps, "_row", "left").join(people, "_row", "left")
               .withColumn("n_private", F.size(F.filter("_found", lambda m: F.coalesce(F.col("_swaps")[m].isNotNull(), F.lit(False)))))
               .withColumn(text, F.when(F.col("_swaps").isNull(), body).otherwise(replaced)))
    return clean.unionByName(swapped.select(*others, "n_private"))
