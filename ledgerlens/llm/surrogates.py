"""Replacement of personal data by surrogates of the same kind and form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

#: Titles that announce a person's name, by gender.
TITLES = {"f": "Mrs|Ms|Miss|Mme|Mlle|Frau|Sra|Señora|Doña|г-жа", "m": "Mr|Monsieur|Herr|Sr|Señor|Don|г-н", "": "Dr|Prof|Mx"}

#: Common given names and parts of family names, by gender and script.
GIVEN = {
    ("f", "latin"): "Anna Clara Elena Emma Ines Julia Laura Lena Lucia Maria Nina Nora Olivia Paula Sara Sofia",
    ("m", "latin"): "Adam Bruno David Emil Felix Hugo Jonas Karl Leon Lukas Martin Oscar Paul Simon Thomas Victor",
    ("", "latin"): "Alex Andrea Ariel Charlie Dominique Jamie Jo Kim Lou Maxime Morgan Noa Robin Sam Sasha Toni",
    ("f", "cyrillic"): "Анна Вера Галина Елена Ирина Мария Нина Ольга",
    ("m", "cyrillic"): "Антон Борис Виктор Иван Максим Николай Олег Павел",
    ("", "cyrillic"): "Саша Женя Валя Слава",
}
FAMILY = {
    "latin": "bal ber bran cas cor dal del fer gal gar hal har kel lan lin mar mel mon nor pal per ros sal sen tal tor val ver vin wal wes zan",
    "cyrillic": "бал бер вал вер гал дан зор кал кор лан лит мар мел мор нар пав пет рог сав сол тар тер фед чер",
}

ADDRESS = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
NETWORK = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
CARD = r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])"
#: In groups, with a country's code, in French, German and Spanish groups, and without groups.
PHONE = r"(?<![\w+])(?:" + "|".join([
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}",
    r"\+\d(?:[ ./()-]{0,2}\d){6,14}",
    r"0\d(?:[ .-]\d{2}){4}",
    r"\(?0\d{1,4}\)?(?: ?/ ?|[ -])(?:\d{5,9}|\d{2,4}(?: \d{2,4}){1,3})",
    r"[6-9]\d(?: \d{3}|\d \d{2})(?: \d{2}){2}",
    r"1?[2-9]\d{9}|0\d{8,11}",
]) + r")(?![\w-])"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
TITLE = rf"(?:{'|'.join(TITLES.values())})\.?"
NAME = r"\p{Lu}(?:['’]?\p{L}{2,}|\p{L})(?:['’-]\p{L}{2,})*"
NAMES = rf"(?<![\p{{L}}]){NAME}(?: {NAME}){{0,2}}"
PERSON = rf"(?<![\p{{L}}]){TITLE}(?: {TITLE}(?= ))*+ {NAME}(?: {NAME}){{0,2}}"
ENTITY = "|".join([ADDRESS, NETWORK, CARD, SOCIAL, PHONE, PERSON])


class Draws:
    """Numbers that depend on a secret, a value, and how often it was tried already."""

    def __init__(self, secret: str, value: Column, attempt: Column):
        self.seed = F.concat_ws("\x1f", F.lit(secret), attempt.cast("string"), value)

    def below(self, n: int | Column, place: int | Column) -> Column:
        place = F.lit(place) if isinstance(place, int) else place
        digest = F.sha2(F.concat_ws("\x1f", self.seed, place.cast("string")), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), F.lit(n) if isinstance(n, int) else n)

    def of(self, words: str, place: int | Column) -> Column:
        options = words.split()
        return F.element_at(F.array(*map(F.lit, options)), (self.below(len(options), place) + 1).cast("int"))


def redrawn(text: Column, draws: Draws) -> Column:
    """``text`` with other letters and digits: capitals stay capitals, and digits that may
    begin a number stay such digits."""
    def other(c: Column, i: Column) -> Column:
        one_of = lambda options: F.substr(F.lit(options), (draws.below(len(options), i) + 1).cast("int"), F.lit(1))
        return (
            F.when(c.between("2", "9"), one_of("23456789")).when(c.isin("0", "1"), one_of("01"))
            .when(c.between("a", "z"), one_of("abcdefghijklmnopqrstuvwxyz"))
            .when(c.between("A", "Z"), one_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).otherwise(c)
        )

    return F.array_join(F.transform(F.split(text, ""), other), "")


def check_sum(digits: Column) -> Column:
    """Card numbers' check sum of ``digits``: 0 modulo 10 if they are valid."""
    doubled = lambda d, i: F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    each = F.transform(F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int")), doubled)
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def named(value: Column) -> Column:
    """The parts of a found ``value`` that have a surrogate of their own, with their kind: the
    words of a person's name, else the whole value with an empty kind."""
    title = F.regexp_extract(value, rf"^{TITLE}(?: {TITLE}(?= ))*+(?= )", 0)
    words = F.split(F.substr(value, F.length(title) + 2), " ")
    gender = F.lit("")
    for g in "fm":
        gender = F.when(title.rlike(rf"(?<![\p{{L}}])(?:{TITLES[g]})(?![\p{{L}}])"), g).otherwise(gender)
    kind = lambda i: F.when(i == F.size(words) - 1, "family").otherwise(F.concat(F.lit("given "), gender))
    each = F.transform(words, lambda w, i: F.struct(w.alias("value"), kind(i).alias("kind")))
    return F.when(value.rlike(rf"^{PERSON}$"), each).otherwise(F.array(F.struct(value.alias("value"), F.lit("").alias("kind"))))


def name_surrogate(value: Column, kind: Column, draws: Draws, attempt: Column) -> Column:
    """A given name of the same gender or a family name, of the same script; each attempt adds
    a part."""
    name = F.lit(None).cast("string")
    for script, parts in FAMILY.items():
        same = value.rlike(r"\p{IsCyrillic}") if script == "cyrillic" else ~value.rlike(r"\p{IsCyrillic}")
        family = F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: draws.of(parts, i))
        name = F.when(same & (kind == "family"), F.initcap(F.array_join(family, ""))).otherwise(name)
        for gender in TITLES:
            given = F.transform(F.sequence(F.lit(0), attempt), lambda i: draws.of(GIVEN[gender, script], i))
            name = F.when(same & (kind == f"given {gender}"), F.array_join(given, "-")).otherwise(name)
    return name


def surrogate(value: Column, secret: str, attempt: Column) -> Column:
    """What stands for ``value``: an address with a like local part at a reserved domain, or a
    like number.  Later attempts draw from more hosts and, where a number's form has few
    others, add an extension, so that any count of values can have one each."""
    draws = Draws(secret, value, attempt)
    up_to = lambda digits: F.pow(F.lit(10), F.least(digits, F.lit(15))).cast("long")
    host = F.concat(F.lit("mail"), draws.below(up_to(2 * attempt + 1), -1).cast("string"), F.lit(".example.com"))
    address = F.concat(redrawn(F.substring_index(value, "@", 1), draws), F.lit("@"), host)
    octets = F.transform(F.split(value, r"\."), lambda _, i: (draws.below(254, i) + 1).cast("string"))
    digits = F.regexp_replace(value, r"\D", "")
    number = F.concat(F.substring(value, 1, 1), redrawn(F.substr(value, F.lit(2)), draws))
    head = F.substr(number, F.lit(1), F.length(number) - 1)
    last = F.pmod(-check_sum(F.concat(F.regexp_replace(head, r"\D", ""), F.lit("0"))), F.lit(10))
    card = F.when(check_sum(digits) % 10 == 0, F.concat(head, last.cast("string"))).otherwise(number)
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    phone = F.concat(country, redrawn(F.substr(value, F.length(country) + 1), draws))
    extension = F.when(attempt > 4, F.concat(F.lit(" x"), draws.below(up_to(2 * attempt - 8), -2).cast("string"))).otherwise("")
    return F.when(value.contains("@"), address).otherwise(F.concat(
        F.when(value.rlike(rf"^{NETWORK}$"), F.array_join(octets, ".")).when(value.rlike(rf"^{CARD}$"), card).otherwise(phone), extension))


def settled_clashes(values: DataFrame, secret: str) -> DataFrame:
    """(value, surrogate) of the names among ``values`` (value, kind), and of the others whose
    first surrogate is not theirs alone.

    A surrogate clashes if it is a surrogate of a smaller value too, or occurs in the
    texts.  Those values draw again until nothing clashes; each new draw is checked
    against all values and all surrogates that stand."""
    spark, folder = values.sparkSession, run_folder(values.sparkSession, "surrogates")
    open_values = values.withColumn("attempt", F.lit(0))
    taken = values.select(F.col("value").alias("surrogate"))
    settled, k = None, 0
    while True:
        value, kind, attempt = F.col("value"), F.col("kind"), F.col("attempt")
        name = name_surrogate(value, kind, Draws(secret, value, attempt), attempt)
        drawn = open_values.withColumn("surrogate", F.when(kind == "", surrogate(value, secret, attempt)).otherwise(name))
        drawn.write.parquet(f"{folder}/drawn{k}")
        drawn = spark.read.parquet(f"{folder}/drawn{k}")
        first = drawn.groupBy("surrogate").agg(F.min("value").alias("owner"))
        free = first.join(taken, "surrogate", "left_anti").select(F.col("surrogate").alias("_s"), "owner")
        stands = drawn.join(free, (drawn["surrogate"] == free["_s"]) & (drawn["value"] == free["owner"]), "left")
        stands.select("value", "kind", "surrogate", "attempt", F.col("owner").isNotNull().alias("stands")).write.parquet(f"{folder}/checked{k}")
        checked = spark.read.parquet(f"{folder}/checked{k}")
        own = checked.filter("stands").select("value", "kind", "surrogate", "attempt")
        settled = own if settled is None else settled.unionByName(own)
        taken = taken.unionByName(own.select("surrogate"))
        open_values = checked.filter("not stands").select("value", "kind", (F.col("attempt") + 1).alias("attempt"))
        if open_values.isEmpty():
            return settled.filter("attempt > 0 or kind <> ''").select("value", "surrogate")
        k += 1


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in place of the mail and network addresses, phone, card and
    social security numbers, and titled names in ``text``, and a column ``n_replaced``.

    One value has one surrogate throughout, different values have different ones, and none
    is a value that occurs in the texts.  Each word of a name is a value, so that all forms of
    a name agree; in a text that names a person with a title, the words of that name are
    replaced wherever they stand, capitalised, without one.  Who knows ``secret`` can repeat
    the choice.  Null texts stay null with 0 replacements; texts without personal data stay as
    they are."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "personal_data")
    likely = F.col(text).rlike(r"[@\d]|" + PERSON)
    found = docs.filter(likely).select(F.xxhash64(text).alias("key"), F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(ENTITY), 0))).alias("value"))
    found.select("key", F.inline(named(F.col("value")))).distinct().write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    settled = settled_clashes(found.groupBy("value").agg(F.max("kind").alias("kind")), secret)
    others = found.groupBy("key", "value").agg(F.max("kind").alias("kind")).join(settled, "value").groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_other"), F.max(F.col("kind") != "").alias("_named"))
    others.write.parquet(f"{folder}/others")
    others = spark.read.parquet(f"{folder}/others").withColumnRenamed("key", "_key")
    joined = docs.join(others, F.xxhash64(docs[text]) == F.col("_key"), "left")

    def chosen(v: Column) -> Column:
        words = F.transform(F.split(v, " "), lambda w: F.coalesce(F.col("_other")[w], w))
        return F.when(v.rlike(r"^\p{L}[^@]*$"), F.array_join(words, " ")) \
            .otherwise(F.coalesce(F.col("_other")[v], surrogate(v, secret, F.lit(0))))

    every = f"{ENTITY}|{NAMES}"
    values = F.when(F.col("_named"), F.regexp_extract_all(text, F.lit(every), F.lit(0))).when(likely, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
    between = F.when(F.col("_named"), F.split(text, every, -1)).otherwise(F.split(text, ENTITY, -1))
    whole = F.array_join(F.zip_with(between, F.col("_chosen"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.filter(F.zip_with("_values", "_chosen", lambda a, b: a != b), lambda x: x)
    return (
        joined.withColumn("_values", values).withColumn("_chosen", F.transform("_values", chosen))
        .withColumn("n_replaced", F.greatest(F.coalesce(F.size(changed), F.lit(0)), F.lit(0)).cast("long"))
        .withColumn(text, F.when(F.size("_chosen") > 0, whole).otherwise(F.col(text)))
        .select(*docs.columns, "n_replaced")
    )
