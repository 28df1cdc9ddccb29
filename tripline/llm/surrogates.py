"""Replace personal data and credentials in texts by made-up surrogates of the same kind and format.

Every detected value gets one surrogate for the whole corpus, drawn from a keyed
hash, so that all mentions of a person, number or address stay mentions of one
and the same. Digits become digits and letters letters, punctuation and case
and country codes stay, a card number that passes its check digit test passes it afterwards,
and a name keeps its gender and script. Names are known by the titles before them;
their other mentions in the same text are replaced too. Surrogates are then checked against each
other and against the real values, and those that clash are drawn again. Where a format
is so full that drawing leads nowhere, its last values trade places with each other.

Everything runs as Spark expressions. Only the detected values and the texts
that hold any are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.llm.tables import read_table, stored

MEN = r"Mr|Mister|Herr|Herrn|Monsieur|Señor|Sr|Signor|господин|г-н"
WOMEN = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|госпожа|г-жа"
NAMED = rf"(?:{MEN}|{WOMEN})\.? "
#: A capitalized word without the ending of a possessive.
NAME = r"\p{Lu}(?:\p{L}|['-](?!s?(?!\p{L}))){1,40}"
#: Cuts a text into capitalized words and what lies between them.
WORDS = rf"(?s)(?<![\p{{L}}\p{{N}}]){NAME}(?!\p{{L}})|.[^\p{{Lu}}]*+"
ASSIGNED = r"""(?i:token|secret|password|passwd|api[_-]?key)["']? ?[:=] ?["']?"""
#: What is detected, by kind. A value's kind is the first whose pattern matches it whole.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "secret": ASSIGNED + r"(?=[+/=_.~-]*+[A-Za-z0-9])[A-Za-z0-9+/_.~-]{5,}[A-Za-z0-9+/=_~-]",
    "access_key": r"(?:AKIA|ASIA|ghp_|gho_|sk_live_|xox[bp]-)(?=-*+[A-Za-z0-9])[A-Za-z0-9-]{16,}",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}",
    "card": r"\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
    "name": rf"{NAMED}{NAME}(?: {NAME})?",
}
DETECT = r"(?<![\p{L}\p{N}+])(?:" + "|".join(PATTERNS.values()) + r")(?![\p{L}\p{N}])"
#: Given names and syllables of surnames, by script.
GIVEN = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leon Marco Nils Oscar Paul Simon Victor",
    ("latin", "female"): "Alice Bianca Clara Diana Emma Flora Helena Irene Julia Laura Maria Nina Olga Paula Sofia Vera",
    ("cyrillic", "male"): "Антон Борис Вадим Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Степан Юрий",
    ("cyrillic", "female"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Клара Лидия Мария Нина Ольга Полина Софья Юлия",
}
SYLLABLES = {"latin": "ba den for gel hart kim lor man nor pel ros sen tal ver win zan",
             "cyrillic": "ба вер гор дан жин зар кол лев мор нов пет рос сав тар фед шин"}


def _number(seed: Column, at: Column | int) -> Column:
    """A number below 65,536 from four hexadecimal digits of ``seed``, by position."""
    return F.conv(F.substring(seed, (F.lit(at) % 61 + 1).cast("int"), F.lit(4)), 16, 10).cast("int")


def _letters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def _scrambled(value: Column, seed: Column) -> Column:
    """``value`` with each digit and letter exchanged for one of its class; hexadecimal stays hexadecimal."""
    span = F.when(value.rlike("^(?i)[0-9a-f]+$"), 6).otherwise(26)

    def other(c: Column, i: Column) -> Column:
        n = _number(F.when(i < 61, seed).otherwise(F.sha2(F.concat(seed, (i / 61).cast("int").cast("string")), 256)), i)
        return (F.when(c.between("0", "9"), (n % 10).cast("string"))
                .when(c.between("a", "z"), F.char(97 + n % span))
                .when(c.between("A", "Z"), F.char(65 + n % span)).otherwise(c))

    return F.array_join(F.transform(_letters(value), other), "")


def _luhn(digits: Column) -> Column:
    """The check digit sum of a card number, modulo 10."""
    def part(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.reverse(_letters(digits)), part), F.lit(0), lambda a, b: a + b) % 10


def _surrogate(kind: Column, value: Column, seed: Column, draw: Column) -> Column:
    """The surrogate of a value in its plain form (see :func:`_parts`) for one draw."""
    card = _scrambled(value, seed)
    body = F.substring(card, F.lit(1), F.length(card) - 1)
    valid = F.concat(body, ((10 - _luhn(F.concat(body, F.lit("0")))) % 10).cast("string"))
    made = (F.when(kind == "ip", F.concat_ws(".", *[(_number(seed, 4 * i) % 254 + 1).cast("string") for i in range(4)]))
            .when((kind == "card") & (_luhn(value) == 0), valid)
            .when(kind == "access_key", F.concat(F.regexp_extract(value, "^(?:AKIA|ASIA|[a-z_]{3,8}[_-])", 0), _scrambled(
                F.regexp_replace(value, "^(?:AKIA|ASIA|[a-z_]{3,8}[_-])", ""), seed)))
            .when(kind == "email", F.concat(_scrambled(F.substring_index(value, "@", 1), seed), F.lit("@"), _scrambled(
                F.substring_index(F.substring_index(value, "@", -1), ".", 1), F.reverse(seed)), F.lit(".example.com"))))
    for script, syllables in SYLLABLES.items():
        options = F.array(*map(F.lit, syllables.split()))
        surname = F.array_join(F.transform(F.sequence(F.lit(0), 2 + draw), lambda i: F.element_at(
            options, _number(seed, 7 * i) % len(syllables.split()) + 1)), "")
        made = made.when(kind == f"surname_{script}", surname)
        for sex in ("male", "female"):
            names = GIVEN[script, sex].lower().split()
            first = F.element_at(F.array(*map(F.lit, names)), _number(seed, 0) % len(names) + 1)
            made = made.when(kind == f"given_{script}_{sex}", F.when(draw == 0, first).otherwise(
                F.concat(first, F.lit("-"), surname)))
    return made.otherwise(_scrambled(value, seed))


def _parts(found: Column) -> Column:
    """A match as an array of ``(kind, before, shown, value)``: text to keep, then a value as shown and in plain form.

    The plain form is what two mentions of the same value share: digits
    without their punctuation, addresses and names in lower case.
    """
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(found.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    kept = (F.when(kind == "secret", F.regexp_extract(found, f"^{ASSIGNED}", 0))
            .when(kind == "phone", F.regexp_extract(found, r"^\+\d{1,3}(?=[ .(-])", 0))
            .when(kind == "account", F.substring(found, 1, 2)).otherwise(""))
    shown = F.substring(found, F.length(kept) + 1, F.length(found))
    plain = (F.when(kind.isin("phone", "card", "national_id"), F.regexp_replace(shown, r"\D", ""))
             .when(kind == "account", F.regexp_replace(shown, " ", ""))
             .when(kind == "email", F.lower(shown)).otherwise(shown))

    def part(kind: Column, before: Column, shown: Column, value: Column) -> Column:
        return F.struct(kind.alias("kind"), before.alias("before"), shown.alias("shown"), value.alias("value"))

    title = F.regexp_extract(found, f"^{NAMED}", 0)
    names = F.split(F.substring(found, F.length(title) + 1, F.length(found)), " ")
    script = F.when(names[0].rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    sex = F.when(title.rlike(rf"^(?:{MEN})\.? $"), "male").otherwise("female")
    surname, given = F.concat(F.lit("surname_"), script), F.concat_ws("_", F.lit("given"), script, sex)
    return (F.when(kind != "name", F.array(part(kind, kept, shown, plain)))
            .when(F.size(names) == 1, F.array(part(surname, title, names[0], F.lower(names[0]))))
            .otherwise(F.array(part(given, title, names[0], F.lower(names[0])),
                               part(surname, F.lit(" "), F.element_at(names, -1), F.lower(F.element_at(names, -1))))))


def _shown_like(shown: Column, plain: Column, kind: Column) -> Column:
    """A surrogate in the look of the value it replaces: its punctuation for numbers, its case for words."""
    filled = F.array_join(F.transform(_letters(shown), lambda c, i: F.when(
        c.rlike("[A-Za-z0-9]"), F.substring(plain, F.length(F.regexp_replace(F.substring(
            shown, F.lit(1), i + 1), "[^A-Za-z0-9]", "")), F.lit(1))).otherwise(c)), "")
    word = F.when((shown == F.upper(shown)) & (F.length(shown) > 1), F.upper(plain)).when(
        kind == "email", plain).otherwise(F.initcap(plain))
    return (F.when(kind.isin("phone", "card", "national_id", "account"), filled)
            .when((kind == "email") | kind.rlike("^(?:given|surname)"), word).otherwise(plain))


def _renamed(text: Column, names: Column) -> Column:
    """``text`` with the surrogates of those capitalized words that are among ``names(value, kind, surrogate)``."""
    def word(w: Column) -> Column:
        known = F.get(F.filter(names, lambda n: n["value"] == F.lower(w)), F.lit(0))
        return F.coalesce(_shown_like(w, known["surrogate"], F.lit("surname")), w)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)), word), "")


def _traded(left: DataFrame, settled: DataFrame) -> DataFrame:
    """Surrogates for values whose format has no free one: each gets the next value of its kind and format.

    A value that is alone trades with one that has a surrogate already, whose row is replaced.
    """
    def shaped(rows: DataFrame) -> DataFrame:
        shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A")
        return rows.select("kind", "value", shape.alias("shape"))

    alone = shaped(left).groupBy("kind", "shape").agg(F.count("*").alias("n")).where("n = 1").select("kind", "shape")
    partner = shaped(settled).join(alone, ["kind", "shape"], "left_semi").groupBy("kind", "shape").agg(
        F.min("value").alias("value")).select("kind", "value", "shape")
    # Sorted ranges keep a crowded format from being put in order by one task.
    group = ["kind", "shape", "range"]
    rows = shaped(left).union(partner).withColumn("range", F.when(
        F.length("value") > 3, F.substring("value", 1, 2)).otherwise(""))
    few = rows.groupBy(*group).agg(F.count("*").alias("n"))
    rows = rows.join(few, group).withColumn("range", F.when(F.col("n") > 1, F.col("range")).otherwise("few"))
    order = Window.partitionBy(*group).orderBy("value")
    following = F.coalesce(F.lead("value").over(order), F.first("value").over(order))
    return rows.select("kind", "value", following.alias("surrogate"))


def assign_surrogates(values: DataFrame, key: str, rounds: int = 8) -> DataFrame:
    """``(kind, value, surrogate)`` for distinct ``(kind, value)`` rows; no surrogate repeats.

    Nor does one equal a real value, unless a format is full: after ``rounds``
    rounds, drawing ends when a round brings nothing, and what is left trades places.
    """
    left, settled, turn = stored(values.select("kind", "value"), "surrogates"), None, 0
    real = left.select("kind", F.col("value").alias("surrogate"))
    while True:
        seed = F.sha2(F.concat_ws("\u0001", F.lit(key), "kind", "value", F.lit(str(turn))), 256)
        drawn = left.withColumn("seed", seed).select("kind", "value", _surrogate(
            F.col("kind"), F.col("value"), F.col("seed"), F.lit(turn)).alias("surrogate"))
        taken = real if settled is None else real.union(settled.select("kind", "surrogate"))
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")).select("kind", "value", "surrogate")
        free = stored(free, "surrogates")
        settled = free if settled is None else settled.union(free)
        left = stored(left.join(free, ["kind", "value"], "left_anti"), "surrogates")
        turn += 1
        if left.isEmpty():
            return settled
        if turn >= rounds and free.isEmpty():
            traded = stored(_traded(left, settled), "surrogates")
            return settled.join(traded, ["kind", "value"], "left_anti").union(traded)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``; same rows and columns otherwise.

    ``key`` decides the surrogates: the same key gives the same ones as long
    as no clash intervenes. Null and empty texts, and texts without personal
    data, come back unchanged. Other columns are never read.
    """
    # Detection is the dear part: mark the texts once, in a copy of the rows, instead of searching for each use.
    marked = stored(docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").rlike(DETECT), F.lit(False))
                                .alias("found")), "marked-texts")
    found = marked.where("found").select("row", F.col("row.text").alias("text"))
    matches = F.transform(F.regexp_extract_all("text", F.lit(DETECT), F.lit(0)), _parts)
    parts = stored(found.select(F.sha2("text", 256).alias("id"), F.posexplode(matches).alias("at", "parts"))
                   .select("id", "at", F.posexplode("parts").alias("nth", "part"))
                   .select("id", "at", "nth", "part.*").dropDuplicates(["id", "at", "nth"]), "personal-data")
    surrogates = assign_surrogates(parts.select("kind", "value").distinct(), key)
    shown = F.concat("before", _shown_like(F.col("shown"), F.col("surrogate"), F.col("kind")))
    name = F.when(F.col("kind").rlike("^(?:given|surname)"), F.struct("value", "kind", "surrogate"))
    texts = (parts.join(surrogates, ["kind", "value"])
             .select("id", F.struct("at", "nth", shown.alias("new")).alias("x"), name.alias("name")).groupBy("id")
             .agg(F.sort_array(F.collect_list("x")).alias("new"), F.sort_array(F.collect_set("name")).alias("names")))
    # The texts between the matches and the new values take turns; parts of one match follow each other directly.
    between = F.split("text", DETECT, -1)
    between = F.when(F.size("names") == 0, between).otherwise(
        F.transform(between, lambda t: _renamed(t, F.col("names"))))
    rebuilt = F.concat(F.col("between")[0], F.array_join(F.transform("new", lambda x, i: F.concat(
        x["new"], F.when((i + 1 < F.size("new")) & (F.get("new", i + 1)["at"] == x["at"]), "").otherwise(
            F.get(F.col("between"), x["at"] + 1)))), ""))
    changed = (found.join(texts, F.sha2("text", 256) == F.col("id")).withColumn("between", between)
               .select(F.col("row").withField("text", rebuilt).alias("row")))
    return marked.where("not found").select("row").union(changed).select("row.*")


def documents_without_personal_data(spark: SparkSession, folder: str, key: str = "tripline") -> DataFrame:
    """All documents, with personal data and credentials replaced by surrogates."""
    return replace_personal_data(read_table(spark, folder, "documents"), key)
