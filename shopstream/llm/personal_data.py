"""Personal data in texts: fixed formats, and look-alikes that boosted trees select. All of it is DataFrame work.

Four formats (email, ip, card, phone) are found by pattern and validated. A pattern takes the longest match, so a card
next to another number is lost with it. Therefore two broad patterns propose whatever looks like an address, and every run
of digit groups within a longer number. Checks such as a card's last digit say which of these are valid, and gradient
boosting learns from form and context how often such spans are: where few are, the valid ones are so by chance. The
trees are trained on counts of feature values and become a SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import documents, stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive repeats and the look-behind change no match; they keep long runs of letters or digits linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Patterns that propose look-alikes: numbers in groups, and names before an @ or its spelled-out forms.
PROPOSALS = {
    "number": r"[+(]?[0-9](?:[\x20().-]{0,3}[0-9]){6,}+",
    "address": r"[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)*+",
}
CONTEXT = r"(?i)(?:phone|tel|call|fax|mobile|mail|contact|card|visa|addr|ip)[^A-Za-z]*+$"
PHONE_CONTEXT = r"(?i)(?<![\p{L}])(?:(?:tele|cell)?phone|tel|call|fax|mobile)[^\p{L}0-9]*+$"
SPELLED_EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}$"
FEATURES = ("address", "digits", "groups", "dots", "brackets", "joined", "beside", "context")
FEWEST_DIGITS, MOST_DIGITS = 8, 19
TREES, RATE = 40, 0.3
#: Of the valid and invalid spans that score above the threshold, at least this share is valid.
PRECISION = 0.995
#: One number in ten passes a card's check by chance. Where over 2 in 11 do, most that pass are real.
CHANCE = float(np.log(2 / 9))

PROPOSED = "array<struct<start:int,end:int,apart:boolean,valid:boolean," + ",".join(f"{n}:int" for n in FEATURES) + ">>"
SPAN = "start: int, end: int, value: string"


def _let(value: Column, use) -> Column:
    """Evaluate a value once, however often an expression uses it."""
    return F.transform(F.array(value), use)[0]


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches as ``(start, end, value)``, in code points."""
    both = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))
    empty = F.struct(F.lit(0).alias("at"), F.lit([]).cast(f"array<struct<{SPAN}>>").alias("out"))

    def add(done: Column, i: Column, x: Column) -> Column:
        value = x["found"][i]
        start = done["at"] + F.length(x["gaps"][i])
        end = start + F.length(value)
        span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

    def place(x: Column) -> Column:
        order = F.when(F.size(x["found"]) > 0, F.sequence(F.lit(0), F.size(x["found"]) - 1)).otherwise(F.lit([]).cast("array<int>"))
        return F.aggregate(order, empty, lambda done, i: add(done, i, x))["out"]

    return _let(both, place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    # Leading zeros don't count; four digits or more are over 255.
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda v: _let(_digits(v), lambda d: F.when(F.length(d).between(16, 19), _passes_luhn(d)).otherwise(F.lit(False))),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def known_spans(text: Column) -> Column:
    """A struct with the validated spans of each kind. Texts without the signs that a kind needs aren't searched."""
    none = F.lit([]).cast(f"array<struct<{SPAN}>>")
    needs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    digit = text.rlike("[0-9]")

    def of(kind: str) -> Column:
        found = F.filter(find_spans(text, PATTERNS[kind]), lambda s: VALID[kind](s["value"]))
        return F.when(needs.get(kind, digit), found).otherwise(none).alias(kind)

    return F.struct(*[of(kind) for kind in KINDS])


def _parts(run: Column) -> Column:
    """All runs of whole digit groups in a number, with as many digits as phones and cards have.

    ``first`` and ``last`` say whether a part begins and ends with the number.
    """

    def of(pieces: Column) -> Column:
        def starting(piece: Column, i: Column) -> Column:
            skipped = F.length(piece["value"]) - F.length(F.regexp_extract(piece["value"], "[+(]?[0-9]+$", 0))
            ahead = F.concat_ws("", *[F.get(pieces, i + k)["value"] for k in range(MOST_DIGITS)])
            last = F.least(i + MOST_DIGITS, F.size(pieces)) - 1

            def ending(x: Column, j: Column) -> Column:
                start, end = piece["start"] + x["skipped"], F.get(pieces, j)["end"]
                value = F.substring(x["ahead"], x["skipped"] + 1, end - start)
                places = (run["start"] + start).alias("start"), (run["start"] + end).alias("end")
                return F.struct(*places, value.alias("value"), (i == 0).alias("first"), (j == F.size(pieces) - 1).alias("last"))

            return _let(F.struct(skipped.alias("skipped"), ahead.alias("ahead")), lambda x: F.transform(F.sequence(i, last), lambda j: ending(x, j)))

        return F.flatten(F.transform(pieces, starting))

    parts = _let(find_spans(run["value"], "[^0-9]*+[0-9]++"), of)
    return F.filter(parts, lambda s: F.length(_digits(s["value"])).between(FEWEST_DIGITS, MOST_DIGITS))


def proposals(text: Column, known: Column) -> Column:
    """Proposed spans with their features, whether they are ``apart`` from all known spans, and whether they are ``valid``."""

    def describe(span: Column, around: Column, address: int) -> Column:
        value, start, end = span["value"], span["start"], span["end"]
        first, last = (F.lit(True), F.lit(True)) if address else (span["first"], span["last"])
        joined = (first & around["before"].rlike("[A-Za-z0-9]$")) | (last & around["after"].rlike("^[A-Za-z0-9]"))
        features = {
            "address": F.lit(address),
            "digits": F.least(F.length(_digits(value)), F.lit(20)),
            "groups": F.least(F.regexp_count(value, F.lit("[0-9]+")), F.lit(8)),
            "dots": F.least(F.regexp_count(value, F.lit(r"\.")), F.lit(4)),
            "brackets": F.contains(value, F.lit("(")).cast("int"),
            "joined": joined.cast("int"),
            "beside": (~first).cast("int") + (~last).cast("int"),
            "context": around["before"].rlike(CONTEXT).cast("int"),
        }
        if address:
            plain = F.regexp_replace(F.regexp_replace(value, r"\x20?(?:@|\(at\)|\[at\])\x20?", "@"), r"\x20?(?:\(dot\)|\[dot\])\x20?", ".")
            valid = plain.rlike(SPELLED_EMAIL)
        else:
            card = value.rlike(f"^{PATTERNS['card']}$") & VALID["card"](value)
            called = value.startswith("+") | (first & around["before"].rlike(PHONE_CONTEXT))
            valid = ~joined & (card | (called & VALID["phone"](value)))
        apart = F.lit(True)
        for kind in KINDS:
            apart = apart & ~F.exists(known[kind], lambda k: (k["start"] < end) & (start < k["end"]))
        return F.struct(start.alias("start"), end.alias("end"), apart.alias("apart"), valid.alias("valid"), *[c.alias(n) for n, c in features.items()])

    def described(run: Column, address: int) -> Column:
        before = F.substring(text, F.greatest(run["start"] - 11, F.lit(1)), F.least(run["start"], F.lit(12)))
        around = F.struct(before.alias("before"), F.substring(text, run["end"] + 1, F.lit(1)).alias("after"))
        spans = F.array(run) if address else _parts(run)
        return _let(around, lambda a: F.transform(spans, lambda s: describe(s, a, address)))

    numbers = F.flatten(F.transform(find_spans(text, PROPOSALS["number"]), lambda s: described(s, 0)))
    addresses = F.flatten(F.transform(find_spans(text, PROPOSALS["address"]), lambda s: described(s, 1)))
    lists = [F.when(text.rlike("[0-9]"), numbers), F.when(text.rlike(r"@|[(\[]at[)\]]"), addresses)]
    return F.concat(*[F.coalesce(x.cast(PROPOSED), F.lit([]).cast(PROPOSED)) for x in lists])


@dataclass
class BoostedTrees:
    """Trees of depth two: (feature, bound, then for either side feature, bound and two values), and a threshold."""

    trees: list[tuple]
    threshold: float

    def score(self, features: Column) -> Column:
        total = F.lit(0.0)
        for feature, bound, low, high in self.trees:
            sides = [F.when(features[FEATURES[f]] <= b, x).otherwise(y) for f, b, x, y in (low, high)]
            total = total + F.when(features[FEATURES[feature]] <= bound, sides[0]).otherwise(sides[1])
        return total

    def selects(self, span: Column) -> Column:
        """Valid spans unless their like are valid by chance, and phone-like numbers whose like are nearly all valid."""
        if not self.trees:
            return span["valid"]
        like_phone = (span["address"] == 0) & (span["digits"] < 16) & (span["joined"] == 0)
        return _let(self.score(span), lambda score: (span["valid"] & (score > CHANCE)) | (like_phone & (score > self.threshold)))


def _best_split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, int, float, float, float]:
    """The split of rows with the largest gain: feature, bound, the two sides' values, gain."""
    best = (0, 0, 0.0, 0.0, -1.0)
    for f in range(x.shape[1]):
        for bound in np.unique(x[:, f]):
            low = x[:, f] <= bound
            (g0, h0), (g1, h1) = ((slope[side].sum(), curve[side].sum() + 1) for side in (low, ~low))
            if (gain := g0 * g0 / h0 + g1 * g1 / h1) > best[4] + 1e-9:
                best = (f, int(bound), RATE * g0 / h0, RATE * g1 / h1, gain)
    return best


def train_trees(features: np.ndarray, counts: np.ndarray, valid: np.ndarray) -> BoostedTrees:
    """Boost on distinct feature values, with how often each occurs and how often it is valid."""
    if not valid.sum() or valid.sum() == counts.sum():
        return BoostedTrees([], 0.0)
    score, trees = np.zeros(len(counts)), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = valid - counts * chance, counts * chance * (1 - chance)
        feature, bound, *_ = _best_split(features, slope, curve)
        low = features[:, feature] <= bound
        sides = []
        for side in (low, ~low):
            f, b, x, y, _ = _best_split(features[side], slope[side], curve[side]) if side.any() else (0, 0, 0.0, 0.0, 0.0)
            sides.append((f, b, float(x), float(y)))
            score[side] += np.where(features[side, f] <= b, x, y)
        trees.append((feature, bound, *sides))
    order = np.argsort(-score, kind="stable")
    right = np.cumsum(valid[order]) / np.cumsum(counts[order])
    last_of_score = np.append(score[order][1:] != score[order][:-1], True)
    good = np.flatnonzero((right >= PRECISION) & last_of_score)
    return BoostedTrees(trees, float(score[order[good[-1]]]) - 1e-6 if len(good) else np.inf)


def fit(found: DataFrame) -> BoostedTrees:
    """Train on the ``proposed`` spans of a table. The driver gets one row for each combination of feature values."""
    spans = found.select(F.explode("proposed").alias("x")).select("x.*")
    counted = spans.groupBy(*FEATURES).agg(F.count("*"), F.sum(F.col("valid").cast("long"))).collect()
    table = np.array(sorted(map(tuple, counted)), np.int64).reshape(-1, len(FEATURES) + 2)
    return train_trees(table[:, :-2], table[:, -2].astype(float), table[:, -1].astype(float))


def _longest(spans: Column) -> Column:
    """Of overlapping spans the longest, then the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct((s["start"] - s["end"]).alias("order"), s["start"].alias("start"), s.alias("span"))))

    def add(done: Column, s: Column) -> Column:
        taken = F.exists(done, lambda d: (d["start"] < s["span"]["end"]) & (s["start"] < d["end"]))
        return F.when(taken, done).otherwise(F.concat(done, F.array(s["span"])))

    return F.aggregate(ordered, F.lit([]).cast(PROPOSED), add)


def with_selected(known: Column, proposed: Column, model: BoostedTrees) -> Column:
    """All spans as ``(kind, start, end)`` by kind and start: the known ones, and selected ones apart from them."""
    extra = _longest(F.filter(proposed, lambda p: p["apart"] & model.selects(p)))

    def place(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), span["end"].alias("end"))

    def of(kind: str) -> Column:
        is_kind = {"email": lambda p: p["address"] == 1, "ip": lambda p: F.lit(False)}
        is_kind["card"] = lambda p: (p["address"] == 0) & (p["digits"] >= 16)
        is_kind["phone"] = lambda p: (p["address"] == 0) & (p["digits"] < 16)
        both = F.concat(F.transform(known[kind], place), F.transform(F.filter(extra, is_kind[kind]), place))
        return F.transform(F.array_sort(both), lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"]))

    return F.flatten(F.array(*[of(kind) for kind in KINDS]))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span by its kind in brackets; of overlapping spans, the one that starts first names them."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(done: Column, s: Column) -> Column:
        upto = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        out = F.when(s["start"] >= done["at"], upto).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, rest)).otherwise(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` (validated spans by kind) and ``spans`` (known and selected ones) of whole texts.

    A null text counts as empty and has no spans. Every row is searched, repeated ones too. Other columns are ignored.
    An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).withColumn("known", known_spans(F.col("text")))
    found = stored(found.select("doc_id", "known", proposals(F.col("text"), F.col("known")).alias("proposed")), "personal-data")
    return found.select("doc_id", "known", with_selected(F.col("known"), F.col("proposed"), fit(found)).alias("spans"))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    found = find_personal_data(documents(spark, data_dir))
    counts = [F.size(F.col("known")[k]).cast("long").alias(f"n_{k}") for k in KINDS]
    known = with_selected(F.col("known"), F.lit([]).cast(PROPOSED), BoostedTrees([], 0.0))
    digest = F.sha2(listed(known), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed(F.col("spans")).alias("spans"))
