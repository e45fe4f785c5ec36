"""Replace personal data in texts by keyed surrogates of the same kind and form.

Each distinct entity gets one surrogate for the whole corpus, so mentions of one person or
account stay connected, and two entities never share one.  Surrogates depend on a secret key;
without it they cannot be recomputed from a guess.  Everything runs as column expressions,
groupings and joins.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickflow.llm.common import fresh_name, keep_table

_WORD = r"\p{L}\p{N}"
_FEMALE, _MALE = "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|Госпожа", "Mr|Herr|Monsieur|Sr|Señor|Господин"
#: Before and after a number whose groups are split by blanks or not at all: no word, path, amount or longer number.
_ALONE, _ENDS = rf"(?<![{_WORD}_+/#.,$€£-])(?<!(?i:isbn)[ :-]{{0,2}})", rf"(?![{_WORD}_]|[.,/-]\d)"
#: The groups of an IPv6 address; the first one tells addresses in use from clock times and program text.
_FIRST, _GROUP = "(?:[23][0-9A-Fa-f]{3}|[Ff][C-Fc-f][0-9A-Fa-f]{2})", "[0-9A-Fa-f]{1,4}"
_TITLE = rf"(?:{_FEMALE}|{_MALE}|Dr|Prof)\.?"
#: Lower-case words inside names.
_PARTICLE = "(?:von|van|der|den|de|la|del|della|da|di|do|dos|das|du|le|el|al|bin|ten|ter|zu|zur)"
_NAME_WORD = r"\p{Lu}\p{L}*+(?:['’-]\p{L}++)*+"
#: How access tokens of common services begin.
_TOKEN_START = "(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|sk-|sk_live_|rk_live_|hf_|npm_|AIza|eyJ)"
#: Patterns of each kind, tried in this order at each place of a text.
PATTERNS = {
    "email": rf"(?<![{_WORD}._%+-])[{_WORD}._%+-]++@[{_WORD}-]++(?:\.[{_WORD}-]++){{1,8}}",
    "secret": r"(?<![A-Za-z])(?i:password|passwd|token|secret|api_?key)[ \t]{0,3}[=:][ \t]{0,3}[\"']?"
              r"(?=[A-Za-z+/_.~-]*\d)[A-Za-z0-9+/_.~-]{6,}",
    "token": rf"(?<![{_WORD}_-]){_TOKEN_START}(?=[A-Za-z_.-]*\d)[A-Za-z0-9_.-]{{15,}}[A-Za-z0-9_]"
             rf"|(?<![{_WORD}_-])(?i:bearer) (?=[A-Za-z+/_.~-]*\d)[A-Za-z0-9+/_.~-]{{16,}}=*",
    "access_key": r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"
             r"|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
             rf"|{_ALONE}(?:(?:1 )?[2-9]\d\d \d{{3}} ?\d{{4}}|(?!214748364[78]|429496729[56])1?[2-9]\d{{9}}|1[3-9]\d \d{{4}} \d{{4}}"
             r"|0[1-9]\d{1,3}[ /-]?\d{6,8}|(?<!\d{4} )0[1-9]\d{1,3} \d{3,4} \d{3,4}(?! \d{4}(?!\d))|0[1-9](?: \d\d){4}"
             rf"|00[1-9]\d{{0,2}}(?: \d{{2,8}}){{2,5}}){_ENDS}",
    "ip": rf"(?<![{_WORD}:.])(?=[A-Fa-f:]*\d){_FIRST}(?:(?::{_GROUP}){{7}}|(?::{_GROUP}){{0,6}}::(?:{_GROUP}(?::{_GROUP}){{0,5}})?|(?::{_GROUP}){{5}}:(?=\d+\.)\d{{1,3}})"
          rf"(?:(?<=\d)(?:\.\d{{1,3}}){{3}})?(?![{_WORD}]|:[0-9A-Fa-f:])"
          r"|(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<!\d)(?:[3-6]\d|2[2-7])\d\d(?:[ -]?\d{4}[ -]?\d{4}[ -]?\d{2,4}|[ -]\d{6}[ -]\d{4,5})(?!\d)",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "name": rf"(?<!\p{{L}}){_TITLE}(?:(?: (?:{_PARTICLE}|\p{{Lu}}\.)){{0,3}} {_NAME_WORD}(?!\.\p{{L}})){{1,3}}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Signs that every entity but a name has, for a fast first look.
_HINT = rf"[@\d=:]|{_TITLE} (?:\p{{Lu}}|{_PARTICLE} )"
_LATIN = ["bcdfghklmnprstvz", "aeiou"]
_CYRILLIC = ["бвгдзклмнпрстфхц", "аеиоу"]
#: Draws after which surrogates become longer than their entities, as the form has too few.
_PLAIN_ATTEMPTS = 6


def _kind(entity: Column) -> Column:
    found = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        found = F.when(entity.rlike(rf"^(?:{pattern})\z"), F.lit(kind)).otherwise(found)
    return found


def _identity(kind: Column, entity: Column) -> Column:
    """What makes two mentions the same entity: case, layout, titles and key names do not count."""
    return (F.when(kind.isin("email"), F.lower(entity))
            .when(kind == "secret", F.regexp_extract(entity, r"^[A-Za-z_]+[ \t]*[=:][ \t]*[\"']?(.*)\z", 1))
            .when(kind == "name", F.regexp_extract(entity, rf"({_NAME_WORD})\z", 1))
            .when(kind == "token", F.regexp_replace(entity, "^(?i:bearer) ", ""))
            .when(kind == "phone", F.regexp_replace(F.regexp_replace(entity, r"\D", ""), r"^1(\d{10})\z", "$1"))
            .when((kind == "ip") & entity.contains(":"), _full_address(entity))
            .when(kind == "ip", entity)
            .otherwise(F.regexp_replace(entity, r"[^A-Za-z0-9]", "")))


def _full_address(address: Column) -> Column:
    """An IPv6 address with all eight groups of four digits; one that ends like IPv4 stays as written."""
    low = F.lower(address)
    head = F.split(F.substring_index(low, "::", 1), ":")
    tail = F.when(low.contains("::"), F.filter(F.split(F.substring_index(low, "::", -1), ":"), lambda g: g != "")).otherwise(
        F.array().cast("array<string>"))
    zeros = F.array_repeat(F.lit("0"), F.greatest(8 - F.size(head) - F.size(tail), F.lit(0)))
    full = F.array_join(F.transform(F.concat(head, zeros, tail), lambda g: F.lpad(g, 4, "0")), ":")
    return F.when(low.contains("."), low).otherwise(full)


def _draw(seed: Column, place: Column | int, signs: str) -> Column:
    """One of ``signs``, chosen by the seed and a place number."""
    place = F.lit(place) if isinstance(place, int) else place
    return F.substring(F.lit(signs), F.pmod(F.xxhash64(seed, place), F.lit(len(signs))).cast("int") + 1, F.lit(1))


def _same_form(text: Column, seed: Column) -> Column:
    """``text`` with each digit and letter replaced by another of its class; hexadecimal text stays so."""
    hexadecimal = text.rlike(r"^[0-9a-f]{12,}\z") & text.rlike("[a-f]")

    def swap(sign: Column, place: Column) -> Column:
        return (F.when(hexadecimal, _draw(seed, place, "0123456789abcdef"))
                .when(sign.rlike(r"\d"), _draw(seed, place, "0123456789"))
                .when(sign.rlike(r"\p{IsCyrillic}"), _draw(seed, place, "".join(_CYRILLIC)))
                .when(sign.rlike(r"\p{Lu}"), _draw(seed, place, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
                .when(sign.rlike(r"\p{L}"), _draw(seed, place, "abcdefghijklmnopqrstuvwxyz"))
                .otherwise(sign))
    return F.array_join(F.transform(F.split(text, ""), swap), "")


def _word(seed: Column, at: int, script: Column, syllables: int = 4) -> Column:
    """A capitalised made-up word of the wanted script."""
    build = lambda signs: F.concat(*(_draw(seed, at + i, signs[i % 2]) for i in range(2 * syllables)), _draw(seed, at + 99, signs[0]))
    return F.initcap(F.when(script.rlike(r"\p{IsCyrillic}"), build(_CYRILLIC)).otherwise(build(_LATIN)))


def _check_digit(digits: Column) -> Column:
    """The last digit that makes a card number valid."""
    doubled = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(
        i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + d)
    return F.pmod(-total, F.lit(10)).cast("string")


def _is_personal(kind: Column, identity: Column) -> Column:
    """Whether it is no mere number of a card's length: those lack the check digit."""
    return (kind != "card") | (F.substring(identity, -1, 1) == _check_digit(F.substr(identity, F.lit(1), F.length(identity) - 1)))


def _surrogate(kind: Column, identity: Column, seed: Column) -> Column:
    """A surrogate for the identity, before it is laid out like each mention."""
    octet = lambda i, least, most: (F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(most - least + 1)) + least).cast("string")
    mailbox, domain = F.substring_index(identity, "@", 1), F.substring_index(identity, "@", -1)
    host, ending = F.regexp_extract(domain, r"^(.*)\.", 1), F.substring_index(domain, ".", -1)
    card = F.concat(F.substring(identity, 1, 1), _same_form(F.substr(identity, F.lit(2), F.length(identity) - 2), seed))
    country = F.greatest(F.length(identity) - 10, F.length(F.regexp_extract(identity, "^0*", 0)))
    phone = F.concat(F.substr(identity, F.lit(1), country), _same_form(F.substr(identity, country + 1), seed))
    start = F.regexp_extract(identity, f"^{_TOKEN_START}?", 0)
    return (F.when(kind == "phone", phone)
            .when(kind == "token", F.concat(start, _same_form(F.substr(identity, F.length(start) + 1), seed)))
            .when(kind == "email", F.concat(_same_form(mailbox, seed), F.lit("@"), _same_form(host, F.sha2(seed, 256)), F.lit("."), ending))
            .when((kind == "ip") & identity.contains(":"), F.concat(
                F.substring(identity, 1, 4), F.regexp_replace(F.substring(F.sha2(seed, 256), 1, 28), "(.{4})", ":$1")))
            .when(kind == "ip", F.concat_ws(".", octet(0, 1, 223), octet(1, 0, 255), octet(2, 0, 255), octet(3, 1, 254)))
            .when(kind == "card", F.concat(card, _check_digit(card)))
            .when(kind == "access_key", F.concat(F.lit("AKIA"), _same_form(F.substr(identity, F.lit(5)), seed)))
            .when(kind == "iban", F.concat(F.substring(identity, 1, 2), _same_form(F.substr(identity, F.lit(3)), seed)))
            .when(kind == "name", _word(seed, 0, identity))
            .otherwise(_same_form(identity, seed)))


def _longer(kind: Column, surrogate: Column, seed: Column, more: int) -> Column:
    """The surrogate with ``more`` further signs: at the front of a mailbox, else at the end."""
    digits, letters = (F.concat(*(_draw(seed, 1000 + i, signs) for i in range(more))) for signs in ("0123456789", "".join(_LATIN)))
    return (F.when(kind == "email", F.concat(letters, surrogate)).when(kind == "name", F.concat(surrogate, letters))
            .otherwise(F.concat(surrogate, digits)))


def _full_name(words: Column, surrogate: Column, key: str) -> Column:
    """A name with its last word replaced by the surrogate, and given names and initials by others.

    A given name always has the same surrogate, which ends like a woman's name if it does.
    """
    def given(word: Column) -> Column:
        seed = F.sha2(F.concat(F.lit(key), F.lit(" first "), word), 256)
        ending = F.when(word.rlike("[аяa]\\z"), F.when(word.rlike(r"\p{IsCyrillic}"), "а").otherwise("a")).otherwise("")
        return (F.when(word.rlike(rf"^{_PARTICLE}\z"), word)
                .when(word.rlike(r"\.\z"), _same_form(word, seed))
                .otherwise(F.concat(_word(seed, 0, word, 3), ending)))

    before = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_join(F.array_append(F.transform(before, given), surrogate), " ")


def _lay_out(kind: Column, entity: Column, surrogate: Column, key: str) -> Column:
    """The surrogate in the layout of one mention: separators, key name, title and given names."""
    signs = F.regexp_replace(entity, r"[^A-Za-z0-9]", "")
    # A mention may have a country code that the identity lacks; a surrogate may be longer than its entity.
    whole = F.concat(F.substr(signs, F.lit(1), F.greatest(F.length(signs) - F.length(surrogate), F.lit(0))), surrogate)
    so_far = lambda i: F.length(F.regexp_replace(F.substr(entity, F.lit(1), i + 1), r"[^A-Za-z0-9]", ""))
    filled = F.array_join(F.transform(F.split(entity, ""), lambda sign, i: F.when(
        sign.rlike("[A-Za-z0-9]"), F.substr(whole, so_far(i), F.lit(1))).otherwise(sign)), "")
    title = F.regexp_extract(entity, r"^(\p{L}+\.?) ", 1)
    name = F.concat(title, F.lit(" "), _full_name(F.split(_untitled(entity), " "), surrogate, key))
    return (F.when(kind.isin("email", "ip"), surrogate)
            .when(kind == "secret", F.concat(F.regexp_extract(entity, r"^([A-Za-z_]+[ \t]*[=:][ \t]*[\"']?)", 1), surrogate))
            .when(kind == "token", F.concat(F.regexp_extract(entity, "^(?i:bearer )?", 0), surrogate))
            .when(kind == "name", name)
            .otherwise(F.concat(filled, F.substr(whole, F.length(signs) + 1))))


def _untitled(name: Column) -> Column:
    return F.regexp_replace(name, r"^\p{L}+\.? ", "")


def _without_titles(text: Column, names: Column) -> Column:
    """``text`` with later mentions of ``names`` (length, old, new), longest first, replaced too."""
    return F.aggregate(names, text, lambda t, n: F.regexp_replace(
        t, F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), n["old"], F.lit(r"\E(?![\p{L}\p{N}])")), n["new"]))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, identity, surrogate) for distinct ``entities`` (kind, identity).

    A surrogate that another entity already has, or that is itself a real entity of the corpus,
    is drawn again until all are distinct.  If a form has too few, surrogates become longer.
    """
    spark = entities.sparkSession
    entities = keep_table(spark, entities, "entities")
    settled, pending = None, entities
    for attempt in count():
        seed = F.sha2(F.concat_ws("\u0001", F.lit(key), "kind", F.lit(str(attempt)), "identity"), 256)
        surrogate = _surrogate(F.col("kind"), F.col("identity"), seed)
        if attempt >= _PLAIN_ATTEMPTS:
            surrogate = _longer(F.col("kind"), surrogate, seed, attempt - _PLAIN_ATTEMPTS + 1)
        drawn = pending.withColumn("surrogate", surrogate)
        real = entities.select("kind", F.col("identity").alias("surrogate"))
        taken = real if settled is None else real.unionByName(settled.select("kind", "surrogate"))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("identity")) == 1
        judged = (drawn.withColumn("first", first)
                  .join(taken.distinct().withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left")
                  .select("kind", "identity", "surrogate", (F.col("first") & F.col("taken").isNull()).alias("free")))
        judged = keep_table(spark, judged, "surrogates")
        free = judged.where("free").drop("free")
        settled = free if settled is None else settled.unionByName(free)
        pending = judged.where(~F.col("free")).select("kind", "identity")
        if pending.isEmpty():
            return settled


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every piece of personal data in ``text`` replaced by its surrogate.

    Finds e-mail and IP addresses, phone, card, bank account and national id numbers, access
    keys, assigned passwords and tokens, and names after a title.  The rest of a text is then
    searched for the same names without a title.  Mentions that differ in case or layout share a
    surrogate, each in its own layout.  Surrogates keep kind, script, length and layout; given
    names keep an ending that tells the gender; card numbers have a valid check digit.  Only the
    length of names and IP addresses may change, and that of forms with too few surrogates.  Numbers that look like a card's but lack the check
    digit stay.

    All rows and columns stay, text aside.  Null and empty texts are returned as they are.
    Texts without personal data pass through the scan; only the others are written once and
    regrouped, and an entity that is mentioned very often is joined, never collected.
    """
    spark = docs.sparkSession
    text = F.col("text")
    suspect = text.rlike(_HINT) & text.rlike(ANY)
    row, number, found = "row", "number", "found"
    hit = keep_table(spark, docs.where(suspect).select(
        F.struct("*").alias(row), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias(found))
        .withColumn(number, F.monotonically_increasing_id()), "personal-data")
    mentions = hit.select(number, F.posexplode(found).alias("place", "entity"))
    mentions = mentions.withColumn("kind", _kind(F.col("entity"))).withColumn("identity", _identity(F.col("kind"), F.col("entity")))
    personal = mentions.select("kind", "identity").distinct().where(_is_personal(F.col("kind"), F.col("identity")))
    surrogates = assign_surrogates(personal, key)
    new = F.when(F.col("surrogate").isNull(), F.col("entity")).otherwise(_lay_out(F.col("kind"), F.col("entity"), F.col("surrogate"), key))
    named = lambda old, new: F.struct(F.length(old).alias("length"), old.alias("old"), new.alias("new"))
    both = F.when(F.col("kind") == "name", F.array(named(_untitled(F.col("entity")), _untitled(F.col("new"))),
                                                   named(F.col("identity"), F.col("surrogate"))))
    replaced = (mentions.join(surrogates, ["kind", "identity"], "left").withColumn("new", new).withColumn("names", both)
                .groupBy(number).agg(F.sort_array(F.collect_list(F.struct("place", "new"))).alias("news"),
                                     F.sort_array(F.array_distinct(F.flatten(F.collect_set("names"))), asc=False).alias("names")))
    between = F.split(F.col(f"{row}.text"), ANY, -1)
    new_text = F.array_join(F.zip_with(between, F.array_append(F.col("news.new"), F.lit("")),
                                       lambda a, b: F.concat(_without_titles(a, F.col("names")), b)), "")
    changed = hit.join(replaced, number).select(*(
        (new_text if c.lower() == "text" else F.col(row)[c]).alias(c) for c in docs.columns))
    return docs.where(~F.coalesce(suspect, F.lit(False))).unionByName(changed)
