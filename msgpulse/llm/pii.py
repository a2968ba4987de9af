"""Personal data in texts: strict patterns, and boosted trees over looser candidates.

Strict patterns find e-mail and IP addresses, payment cards and international
phone numbers.  Looser patterns propose further spans, which may overlap: groups
of digits, long numbers, addresses written with (at) and (dot), and keys after
words like "token".  Boosted trees judge each by its format and the text around
it, against a threshold calibrated for each kind.  Everything is a Spark
expression over the text, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Characters before a candidate that the trees look at.
CONTEXT = 24
#: Array elements summed at a time; keeps running totals of very long arrays cheap.
TOTALS = 256
#: When thresholds are calibrated, covering harmless text counts as so many misses.
WRONG = 10
EXAMPLES = 6000


@dataclass(frozen=True)
class Kind:
    """A pattern, a cheap test that a text can hold it, and a check of each match."""

    name: str
    pattern: str
    possible: str
    valid: Callable[[Column], Column]


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether up to 20 digits pass the Luhn check; every second digit from the right counts as the digits of its double."""
    padded = F.lpad(number, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    return sum(F.substring(doubled if i % 2 else padded, i, 1).cast("int") for i in range(1, 21)) % 10 == 0


# A run that already failed from its first character is not tried again from the next one, which
# keeps long runs linear: hence the look-behinds. Possessive repeats (++) match the same, without a stack.
BASE = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda v: F.lit(True)),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         lambda v: ~F.exists(F.split(v, r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))) > 3) & ~F.exists(F.split(v, r"\."), lambda x: F.right(x, F.lit(3)).cast("int") > 255)),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", lambda v: F.length(digits(v)).between(16, 19) & luhn(F.left(digits(v), F.lit(20)))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda v: F.length(digits(v)).between(8, 15)),
)
LOOSE = (
    Kind("secret", r"(?i)\b(?:token|secret|password|passwd|api[_-]?key)\b[\"']?\x20?[=:]\x20?[\"']?(?=[A-Za-z0-9+/_=.-]{12})[A-Za-z0-9+/_=-]++(?:\.[A-Za-z0-9+/_=-]++)*+", "", lambda v: F.lit(True)),
    Kind("written_email", r"(?i)\b[A-Za-z0-9._%+-]{1,64}\x20?[(\[]\x20?at\x20?[)\]]\x20?[A-Za-z0-9-]{1,63}(?:(?:\x20?[(\[]\x20?dot\x20?[)\]]\x20?|\.)[A-Za-z0-9-]{1,63}){1,5}", "", lambda v: F.lit(True)),
    Kind("number", r"(?<![0-9])[0-9]{9,19}(?![0-9])", "", lambda v: F.lit(True)),
    Kind("grouped_number", r"(?<![0-9+])[(]?[0-9]{2,5}[)]?(?:[\x20./-]{1,2}[(]?[0-9]{2,5}[)]?){1,5}(?![0-9])", "", lambda v: F.lit(True)),
)
#: A text without these characters holds none of the looser candidates of the kind.
NEEDS = {"secret": "[=:]", "written_email": r"[(\[]\x20?[Aa][Tt]", "number": "[0-9]{9}", "grouped_number": "[0-9]{2}[ )./-]"}


def running_totals(lengths: Column) -> Column:
    """For each element, the sum of those before it."""
    def grow(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    parts = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(lengths) - 1, F.lit(0)) / TOTALS).cast("int")),
                        lambda k: grow(F.slice(lengths, k * TOTALS + 1, F.lit(TOTALS))))
    return F.flatten(F.transform(F.array(parts), lambda p: F.flatten(F.transform(
        F.array(grow(F.transform(p, lambda x: F.element_at(x, -1)))), lambda before: F.flatten(F.transform(
            p, lambda x, i: F.transform(F.slice(x, F.lit(1), F.size(x) - 1), lambda y: y + F.get(before, i))))))))


def unused(docs: DataFrame, name: str) -> str:
    """The name, with so many underscores added that no column of the table has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def matches(text: Column, kind: Kind) -> Column:
    """All matches from left to right: the text since the one before (``gap``), ``value``, and what follows (``after``)."""
    gaps = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    here = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(gaps) - 1), lambda v, g: F.struct(g.alias("gap"), v.alias("value")))
    paired = F.zip_with(here, F.slice(gaps, F.lit(2), F.greatest(F.size(gaps) - 1, F.lit(0))),
                        lambda m, g: F.struct(m["gap"].alias("gap"), m["value"].alias("value"), F.left(g, F.lit(2)).alias("after")))
    possible = F.contains(text, F.lit(kind.possible)) if kind in BASE and kind.possible else F.regexp_like(text, F.lit(NEEDS.get(kind.name, "[0-9]")))
    return F.when(possible, paired).otherwise(F.array().cast("array<struct<gap:string,value:string,after:string>>"))


def located(found: Column) -> Column:
    """Adds start and end, in code points."""
    starts = running_totals(F.transform(found, lambda m: F.length(m["gap"]) + F.length(m["value"])))
    return F.zip_with(found, starts, lambda m, before: F.struct(
        (before + F.length(m["gap"])).alias("start"), (before + F.length(m["gap"]) + F.length(m["value"])).alias("end"),
        m["value"].alias("value"), m["gap"].alias("gap"), m["after"].alias("after")))


#: Words before a number that speak for or against a person behind it.
PERSONAL = r"(?i)(?:phone|tel|call|mobile|cell|fax|contact|card|account|konto|iban|ssn|passport|customer|patient|number)\W*$"
OTHERWISE = r"(?i)(?:version|isbn|page|pages|chapter|vol|year|since|from|until|total|about|serial|build|score|price|order|issue|sum)\W*$"


def features(value: Column, gap: Column, after: Column) -> Column:
    """Format and context of a candidate as an array of doubles."""
    before = F.right(gap, F.lit(CONTEXT))
    number = digits(value)
    flags = [
        F.regexp_like(before, F.lit(PERSONAL)), F.regexp_like(before, F.lit(OTHERWISE)),
        F.regexp_like(before, F.lit(r"[\w.,$€£#/-]$")), F.regexp_like(after, F.lit(r"^(?:[\w%€£/-]|[.,:][0-9])")),
        F.regexp_like(value, F.lit(r"^(?:(?:19|20)[0-9]{2}[./-][01]?[0-9][./-][0-3]?[0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2})")),
        F.regexp_like(value, F.lit(r"^(?:19|20)[0-9]{2}[ /-]+(?:19|20)?[0-9]{2}$")), F.regexp_like(value, F.lit(r"^(?:19|20)[0-9]{2}[01][0-9][0-3][0-9]")),
        F.contains(value, F.lit("(")), F.regexp_like(value, F.lit(r"(?i)[(\[]\x20?at")), F.regexp_like(value, F.lit("[=:]")), luhn(F.left(number, F.lit(20))),
    ]
    counts = [F.length(number), F.length(value), F.regexp_count(value, F.lit("[0-9]+")), F.regexp_count(value, F.lit("-")), F.regexp_count(value, F.lit(" ")),
              F.regexp_count(value, F.lit("[./]")), F.length(F.regexp_extract(value, "^[(]?([0-9]*)", 1)), F.length(F.regexp_extract(value, "([0-9]*)[)]?$", 1)),
              F.length(F.regexp_replace(value, "[^g-zG-Z]", ""))]
    return F.array(*(x.cast("double") for x in (*flags, *counts)))


SIZE = 20
#: Made-up examples by which the trees learn: D is a digit, H a hexadecimal digit, L a letter.
FORMATS = {
    ("number", 1): ("DDDDDDDDDDDDDDDD", "DDDDDDDDDDDDDDDD", "DDDDDDDDDDDDDDD", "0DDDDDDDDDD", "DDDDDDDDDD"),
    ("number", 0): ("20DD0DDDDDDD", "20DD1D0DDDDDDD", "1DDDDDDDDD000", "DDD000000", "97DDDDDDDDDDD"),
    ("grouped_number", 1): ("(DDD) DDD-DDDD", "DDD-DDD-DDDD", "DDD-DD-DDDD", "0DDD DDD DDDD", "DDDD DDDD DDDD DDDD", "DDDD-DDDD-DDDD-DDDD"),
    ("grouped_number", 0): ("20DD-0D-1D", "1D.0D.20DD", "0D/1D/19DD", "19DD-20DD", "DD-DD", "DDD-DDD", "DD.DD", "DD DDD", "DD 20DD", "20DD-0D-0D 1D", "DD DD DD", "978-DD-DDD-DDDD"),
    ("secret", 1): ('token = "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH', "api_key=HHHHHHHHHHHHHHHHHHHHHHHHLLLL", "password: LLLDLLLDLLDDLL", 'secret="DLLLDLLDLLLDLLLDLLDL', "token=HLHHLLHHLHLHLL.HHLLHLHHLLLHHLHHLLHHHLHHL.HLHHLHHLLHH", "token: " + "H" * 300),
    ("secret", 0): ("password: LLLLLLLLLLLLLL", "token = LLLLLLLL_LLLLLLL", "secret: LLLLLLLLLLLLL-LLLLL"),
    ("written_email", 1): ("LLLL.LLLLL (at) LLLLLL (dot) LLL", "LLLLDD[at]LLLLLLL.LLL", "LLLLLL (at) LLLLL.LL"),
    ("written_email", 0): ("LLL (at) DD.DD", "LLLLL (at) D.D"),
}
NEUTRAL = ("LLLL LL ", "LLLLLL. ", "LLL LLLL, ", "", "LLLLL: ")
SPEAKING = {1: ("phone ", "call ", "card number ", "account: ", "contact "), 0: ("version ", "since ", "total ", "page ", "price $")}


def examples(spark: SparkSession) -> DataFrame:
    """Labelled candidates written from FORMATS, each after a neutral or a telling word."""
    rows = [(kind, label, F.array(*map(F.lit, formats))) for (kind, label), formats in FORMATS.items()]
    numbers = spark.range(0, EXAMPLES, 1, 1)

    def pick(options: Column, salt: int) -> Column:
        return F.get(options, F.pmod(F.xxhash64(F.lit(salt), "id"), F.size(options)).cast("int"))

    def written(form: Column, salt: int) -> Column:
        def one(c: Column, i: Column) -> Column:
            drawn = F.pmod(F.xxhash64(F.lit(salt), F.col("id"), i), F.lit(1 << 20)).cast("int")
            return reduce(lambda rest, s: F.when(c == s[0], F.substr(F.lit(s[1]), drawn % len(s[1]) + 1, F.lit(1))).otherwise(rest),
                          (("D", "0123456789"), ("H", "0123456789abcdef"), ("L", "abcdefghijklmnoprstuvwy")), c)
        return F.array_join(F.transform(F.split(form, ""), one), "")

    def table(k: int, kind: str, label: int, formats: Column) -> DataFrame:
        around = F.array(*map(F.lit, NEUTRAL * 3 + SPEAKING[label]))
        return (numbers.where(F.col("id") % len(rows) == k)
                .select("id", F.lit(kind).alias("kind"), F.lit(label).alias("label"), written(pick(formats, 1), 2).alias("value"),
                        F.when(pick(around, 3).isin(*SPEAKING[0], *SPEAKING[1]), pick(around, 3)).otherwise(written(pick(around, 3), 4)).alias("gap"),
                        pick(F.array(*map(F.lit, (" ", ".", "\n", ", ", "!!", ""))), 5).alias("after")))

    return reduce(DataFrame.unionByName, (table(k, *row) for k, row in enumerate(rows)))


@dataclass(frozen=True)
class Judge:
    """Boosted trees as nested tuples (feature, threshold, left, right) or leaves, with weights, and a threshold per kind."""

    trees: tuple
    weights: tuple[float, ...]
    thresholds: dict[str, float]

    def score(self, row: Column) -> Column:
        def walk(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(row[feature] <= threshold, walk(left)).otherwise(walk(right))
        return sum(F.lit(w) * walk(t) for w, t in zip(self.weights, self.trees, strict=True))


def read_trees(model: GBTClassificationModel) -> tuple:
    def read(node):
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        return (node.split().featureIndex(), float(node.split().threshold()), read(node.leftChild()), read(node.rightChild()))
    return tuple(read(t._call_java("rootNode")) for t in model.trees)


def train_judge(spark: SparkSession) -> Judge:
    """Fits the trees on two thirds of the examples and calibrates each kind's threshold on the rest.

    The threshold lies halfway between the two neighbouring scores that part the examples at the least cost."""
    names = [f"f{i}" for i in range(SIZE)]
    rows = examples(spark).withColumn("f", features(F.col("value"), F.col("gap"), F.col("after")))
    rows = rows.select("id", "kind", F.col("label").cast("double").alias("label"), *(F.col("f")[i].alias(n) for i, n in enumerate(names)))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).withColumn("held", F.pmod(F.xxhash64("id"), F.lit(3)) == 0)
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(rows.where("not held"))
    judge = Judge(read_trees(model), tuple(model.treeWeights), {})
    held = rows.where("held").select("kind", "label", judge.score(F.array(*names)).alias("score")).collect()
    thresholds = {}
    for kind in LOOSE:
        known = sorted(((r.score, r.label) for r in held if r.kind == kind.name), reverse=True)
        cost = least = sum(label for _, label in known)
        thresholds[kind.name] = known[0][0] + 1
        for (score, label), (following, _) in zip(known, [*known[1:], (known[-1][0] - 1, 0)], strict=True):
            cost += -1 if label else WRONG
            if cost < least and following < score:
                least, thresholds[kind.name] = cost, (score + following) / 2
    return Judge(judge.trees, judge.weights, thresholds)


def accepted(kind: Kind, judge: Judge, match: Column) -> Column:
    """Whether a match is personal data."""
    if kind in BASE:
        return kind.valid(match["value"])
    rows = F.array(features(match["value"], match["gap"], match["after"]))
    return F.get(F.transform(rows, judge.score), F.lit(0)) >= judge.thresholds[kind.name]


def rewritten(docs: DataFrame, text_col: str, kind: Kind, judge: Judge, write: Callable[[Column], Column]) -> DataFrame:
    """Replaces the accepted matches of a kind by what ``write`` makes of them."""
    def piece(m: Column) -> Column:
        return F.concat(m["gap"], F.when(accepted(kind, judge, m), write(m["value"])).otherwise(m["value"]))

    found, rest = unused(docs, "_found"), unused(docs, "_rest")
    rows = docs.withColumns({found: matches(F.col(text_col), kind), rest: F.element_at(F.split(text_col, kind.pattern, -1), -1)})
    text = F.concat(F.array_join(F.transform(found, piece), ""), rest)
    return rows.withColumn(text_col, F.when(F.size(found) > 0, text).otherwise(F.col(text_col))).drop(found, rest)


def find_personal_data(docs: DataFrame, judge: Judge, text_col: str = "text") -> DataFrame:
    """Adds ``base``, the spans of the strict patterns by kind, and ``found``, those accepted by the trees.

    Both are arrays of (kind, start, end), end exclusive, ordered by kind as
    listed in BASE and LOOSE and then by start.  Looser candidates are sought in the
    text outside the strict spans.  A null text counts as empty and has none; repeated rows each get their spans, and an
    empty table gives an empty result.
    All columns stay; existing ones named ``base`` or ``found`` are replaced."""
    opened, held = unused(docs, "_open"), {k.name: unused(docs, f"_{k.name}") for k in (*BASE, *LOOSE)}

    def spans(kind: Kind) -> Column:
        kept = F.filter(located(F.col(held[kind.name])), lambda m: accepted(kind, judge, m))
        return F.transform(kept, lambda m: F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    marked = docs.withColumn(opened, F.coalesce(text_col, F.lit("")))
    marked = marked.withColumns({held[k.name]: matches(F.col(opened), k) for k in BASE})
    marked = reduce(lambda d, k: rewritten(d, opened, k, judge, lambda v: F.repeat(F.lit("\x01"), F.length(v))), BASE, marked)
    marked = marked.withColumns({held[k.name]: matches(F.col(opened), k) for k in LOOSE})
    return marked.withColumns({"base": F.concat(*map(spans, BASE)), "found": F.concat(*map(spans, LOOSE))}).drop(opened, *held.values())


def redact(docs: DataFrame, judge: Judge, text_col: str = "text") -> DataFrame:
    """Replaces personal data in the text by its kind in angle brackets, such as <email>.

    Kinds are replaced one after the other, the strict ones first, so overlapping
    spans are covered once.  A null text stays null, repeated rows stay repeated, an empty table stays empty, and all other columns stay as they are."""
    return reduce(lambda d, k: rewritten(d, text_col, k, judge, lambda v: F.lit(f"<{k.name}>")), (*BASE, *LOOSE), docs)
