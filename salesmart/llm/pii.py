"""Personal data: validated formats, and boosted trees over broader candidates.

Addresses and numbers in standard form are found by pattern and checked.
Broad generators then propose spans that merely look like contact data or
long numbers.  Gradient-boosted trees score each proposal by its format and
its surroundings; they learn from the proposals that the checks have confirmed,
from the same data written in other forms, and from numbers that are clearly
something else: dates, year ranges, ISBNs, order numbers.  A threshold calibrated
on texts the trees have not seen selects the spans to redact besides the standard
ones.

The fitted trees become one column expression, so scanning the corpus neither
shuffles texts nor leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.spans import let, matches, spans_of, without_overlap
from salesmart.llm.tables import whole_text

KINDS = ("email", "ip", "card", "phone", "contact", "number")
# A match can only begin where a run of its characters begins or the last match ended;
# saying so, and never giving characters back, keeps long runs from being tried again.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

CONTACT = r"(?:\G|(?<![\p{L}0-9._%+-]))[\p{L}0-9._%+-]++\x20?(?:@|[\[(]\x20?at\x20?[\])])\x20?[\p{L}0-9.-]++(?:\x20?[\[(]\x20?dot\x20?[\])]\x20?[\p{L}0-9-]++)*+"
NUMBER = r"[+(]?[0-9](?:[\x20().\-/]{0,2}[0-9]){6,}+"
CLUE = r"(?i)(mail|contact|tel|phone|fax|call|mobile|card|account|address|\bip\b)"
# Numbers that are no personal data although many have as many digits as a phone number.
YEAR = r"(?:1[5-9]|20)[0-9]{2}"
DAY = rf"(?:{YEAR}[-/.\x20][01]?[0-9][-/.\x20][0-3]?[0-9]|[0-3]?[0-9][-/.\x20][0-3]?[0-9][-/.\x20]{YEAR})"
DATE = rf"^\(?(?:{DAY}(?:\)?[-/.\x20(]{{1,2}}(?:{DAY}|[0-9]{{1,6}}))?|{YEAR}[01][0-9][0-3][0-9](?:[0-9]{{2}}){{0,3}}|{YEAR}[-/\x20]{{1,2}}{YEAR})$"
REFERENCE = r"(?i)\b(isbn|order|invoice|ref|reference|ticket|item|serial|part|case|batch|tracking|version)\b[^0-9]{0,12}$"
CONTEXT = 24


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""

    def value(digit: Column, i: Column) -> Column:
        return F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579")).otherwise(digit).cast("int")

    each = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    return F.aggregate(F.transform(each, value), F.lit(0), lambda a, v: a + v) % 10 == 0


def is_isbn(digits: Column) -> Column:
    """Whether a digit string is a 13-digit book number with the right check digit."""
    each = F.transform(F.split(digits, ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * F.when(i % 2 == 1, 3).otherwise(1))
    return digits.rlike("^97[89][0-9]{10}$") & (F.aggregate(each, F.lit(0), lambda a, v: a + v) % 10 == 0)


def base_spans(text: Column) -> Column:
    """Email addresses, IP addresses, payment cards and international phone numbers that pass their checks."""

    def is_card(m: Column) -> Column:
        digits = _digits(m["text"])
        return F.length(digits).between(12, 19) & passes_luhn(digits)

    emails = matches(text, EMAIL)
    ips = F.filter(matches(text, IP), lambda m: m["text"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    cards = F.filter(matches(text, CARD), is_card)
    phones = F.filter(matches(text, PHONE), lambda m: F.length(_digits(m["text"])).between(9, 15))
    found = [spans_of(m, kind, rank) for rank, (kind, m) in enumerate(zip(KINDS, (emails, ips, cards, phones), strict=False))]
    return F.when(text.rlike("[0-9][0-9.\x20()-]|@"), F.concat(*found)).otherwise(F.filter(found[0], lambda _: F.lit(False)))


def _features(m: Column) -> dict[str, Column]:
    """Format and context of a proposal, as numbers."""
    text = m["text"]
    digits = _digits(text)
    return {
        "length": F.length(text),
        "digits": F.length(digits),
        "groups": F.size(F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0))),
        "dots": F.length(text) - F.length(F.replace(text, F.lit("."), F.lit(""))),
        "signs": F.length(F.regexp_replace(text, r"[\p{L}0-9.]", "")),
        "at": F.contains(text, F.lit("@")).cast("int"),
        "plus": F.startswith(text, F.lit("+")).cast("int"),
        "luhn": passes_luhn(digits).cast("int"),
        "ordinary": (text.rlike(DATE) | is_isbn(digits)).cast("int"),
        "reference": m["before"].rlike(REFERENCE).cast("int"),
        "clue": m["before"].rlike(CLUE).cast("int"),
        "joined": (m["before"].rlike(r"[\p{L}0-9_=]$") | m["after"].rlike(r"^[\p{L}0-9_=]")).cast("int"),
    }


def proposals(text: Column) -> Column:
    """Spans that may be contact data or personal numbers, with their features."""

    def described(found: Column, kind: str, rank: int) -> Column:
        return F.transform(
            found,
            lambda m: F.struct(
                m["start"].cast("long").alias("start"),
                (m["start"] + F.length(m["text"])).cast("long").alias("end"),
                F.lit(kind).alias("kind"),
                F.lit(rank).alias("rank"),
                F.struct(*(v.cast("double").alias(k) for k, v in _features(m).items())).alias("features"),
            ),
        )

    contacts = described(matches(text, CONTACT, CONTEXT), "contact", 4)
    numbers = described(matches(text, NUMBER, CONTEXT), "number", 5)
    likely = text.rlike(r"[0-9][\x20().\-/]{0,2}[0-9]|@|[\[(]\x20?at\x20?[\])]")
    return F.when(likely, F.concat(contacts, numbers)).otherwise(F.filter(contacts, lambda _: F.lit(False)))


FEATURES = ("length", "digits", "groups", "dots", "signs", "at", "plus", "luhn", "ordinary", "reference", "clue", "joined")


@dataclass(frozen=True)
class ProposalModel:
    """Boosted trees and the score from which a proposal is redacted; without trees none is."""

    trees: GBTClassificationModel | None
    threshold: float = 1.0

    def score(self, features: Column) -> Column:
        """The probability of personal data, as a column expression of a proposal's features."""

        def value(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(float(node.prediction()))
            split = node.split()
            below = features[FEATURES[split.featureIndex()]] <= float(split.threshold())
            return F.when(below, value(node.leftChild())).otherwise(value(node.rightChild()))

        weighted = [value(t._java_obj.rootNode()) * w for t, w in zip(self.trees.trees, self.trees.treeWeights, strict=True)]
        return 1 / (1 + F.exp(-2 * sum(weighted[1:], weighted[0])))


def _book_number(number: Column) -> Column:
    """An ISBN made from a number below a billion."""
    start = F.concat(F.lit("978"), F.lpad(number.cast("string"), 9, "0"))
    return F.element_at(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(start, d.cast("string"))), is_isbn), 1)


def _made_examples(found: DataFrame) -> DataFrame:
    """``aside``, ``label`` and ``features`` of proposals written into the places of checked addresses and phone numbers.

    Personal: the same data as people also write them.  Not personal: a time,
    a range of years, a book number, and the phone number's digits as an order
    number.
    """
    spans = found.select("aside", "text", F.explode("base").alias("b")).filter(F.col("b.kind").isin("email", "phone"))
    start, end = F.col("b.start").cast("int"), F.col("b.end").cast("int")
    span = F.substring("text", start + 1, end - start)
    at = F.replace(span, F.lit("@"), F.lit(" (at) "))
    name, host = F.substring_index(span, "@", 1), F.substring_index(span, "@", -1)
    spelt = F.concat(name, F.lit(" (at) "), F.replace(host, F.lit("."), F.lit(" (dot) ")))
    national = F.regexp_replace(span, r"^\+[0-9]+[\x20.-]*", "")
    bracketed = F.regexp_replace(national, r"^([0-9]{2,4})[\x20.-]", r"($1) ")

    def written(label: float, form: Column, lead: str = "") -> Column:
        return F.struct(F.lit(label).alias("label"), F.lit(lead).alias("lead"), form.alias("form"))

    some = F.pmod(F.xxhash64("text", "b.start"), F.lit(10**9))
    day = F.date_add(F.lit("1970-01-01").cast("date"), (some % 20000).cast("int"))
    year = 1900 + some % 100
    book = _book_number(some)
    others = [
        written(0.0, F.concat(day.cast("string"), F.lit(" "), F.lpad((some % 24).cast("string"), 2, "0"))),
        written(0.0, F.concat_ws("-", year, year + some % 20)),
        written(0.0, book),
        written(0.0, F.regexp_replace(book, "^(...)(.)(..)(......)(.)$", "$1-$2-$3-$4-$5")),
    ]
    emails = F.array(written(1.0, at), written(1.0, spelt), *others)
    order = written(0.0, F.regexp_replace(national, "[^0-9]", ""), " order "), written(0.0, national, " order no. ")
    phones = F.array(*(written(1.0, form) for form in (F.substring(span, 2, end - start), national, bracketed)), *order, *others)

    before = F.substring("text", F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
    forms = F.explode(F.array_distinct(F.when(F.col("b.kind") == "email", emails).otherwise(phones)))
    placed = spans.select("aside", before.alias("before"), forms.alias("f"), F.substring("text", end + 1, F.lit(CONTEXT)).alias("after"))
    placed = placed.select("aside", "f.label", F.concat("before", "f.lead").alias("before"), "f.form", "after")
    placed = placed.select("aside", "label", F.length("before").alias("from"), F.length("form").alias("size"), F.concat("before", "form", "after").alias("text"))
    proposed = placed.select("aside", "label", "from", "size", F.explode(proposals(F.col("text"))).alias("p"))
    return proposed.filter((F.col("p.start") < F.col("from") + F.col("size")) & (F.col("from") < F.col("p.end"))).select("aside", "label", "p.features")


def proposal_examples(docs: DataFrame) -> DataFrame:
    """Examples from the proposals in all texts: ``aside``, ``label``, ``features`` and ``weight``, how many are equal.

    A proposal is an example of personal data when a checked format confirms
    part of it, or when it is such data rewritten in another form.  Dates, book
    numbers and numbers named as an order's or the like are examples of other
    data.  What else looks like contact data but is not confirmed may well be
    some, so it is no example of either kind.  A quarter of the texts is set
    aside.
    """
    texts = docs.select(whole_text().alias("text"))
    found = texts.select("text", (F.pmod(F.hash("text"), F.lit(4)) == 0).alias("aside"), base_spans(F.col("text")).alias("base"), proposals(F.col("text")).alias("all"))
    one = found.select("aside", "base", F.explode("all").alias("p"))
    confirmed = F.exists("base", lambda b: (F.col("p.start") < b["end"]) & (b["start"] < F.col("p.end")))
    like_phone = F.col("p.features.digits").between(9, 15) & (F.col("p.features.groups") > 1)
    ordinary = F.col("p.features.ordinary") == 1
    other = ordinary | ((F.col("p.features.reference") == 1) & (F.col("p.features.clue") == 0))
    # An ordinary number may also pass a card's check by chance, which says nothing.
    unsure = F.when(confirmed, ordinary).otherwise((F.col("p.kind") == "contact") | (like_phone & ~other))
    examples = one.filter(~unsure).select("aside", confirmed.cast("double").alias("label"), "p.features")
    return examples.union(_made_examples(found)).groupBy("aside", "label", "features").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def train_proposals(docs: DataFrame, precision: float = 0.98, trees: int = 8) -> ProposalModel:
    """Fit the trees and calibrate the threshold on the examples in all texts.

    The threshold is the lowest at which ``precision`` of the proposals in the
    texts set aside are confirmed.  If all examples agree, or no threshold is
    good enough, no proposal will be redacted.
    """
    examples = proposal_examples(docs).persist()
    try:
        learnt = examples.filter("not aside")
        if learnt.select("label").distinct().count() < 2:
            return ProposalModel(None)
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(learnt.select("label", "weight", "features.*"))
        fitted = GBTClassifier(featuresCol="vector", weightCol="weight", maxIter=trees, maxDepth=3, seed=1).fit(rows)
        model = ProposalModel(fitted)
        step = F.floor(model.score(F.col("features")) * 100)
        counts = examples.filter("aside").groupBy(step.alias("step")).agg(F.sum(F.col("label") * F.col("weight")), F.sum("weight")).orderBy(F.desc("step")).collect()
    finally:
        examples.unpersist()
    best, right, all_ = 2.0, 0.0, 0
    for score, confirmed_here, here in counts:
        right, all_ = right + confirmed_here, all_ + here
        if score >= 50 and right >= precision * all_:
            best = score / 100
    return ProposalModel(fitted, best) if best <= 1 else ProposalModel(None)


def find_personal_data(docs: DataFrame, model: ProposalModel) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` spans (start, end, kind, rank) of each row's whole text.

    Added spans overlap neither checked ones nor each other; of two that
    would, the contact stays.  A null text counts as empty and has no spans;
    repeated rows are each searched.
    """
    rows = docs.select("doc_id", whole_text().alias("text"))
    base = base_spans(F.col("text")).alias("base")
    if model.trees is None:
        return rows.select("doc_id", base).select("doc_id", "base", F.filter("base", lambda _: F.lit(False)).alias("added"))

    def chosen(found: Column) -> Column:
        good = F.filter(found, lambda p: let(p["features"], model.score) >= model.threshold)
        return F.transform(good, lambda p: F.struct(p["start"], p["end"], p["kind"], p["rank"]))

    rows = rows.select("doc_id", base, chosen(proposals(F.col("text"))).alias("added"))
    rows = rows.withColumn("added", without_overlap(F.col("added"), F.col("base")))
    contacts = F.filter("added", lambda s: s["kind"] == "contact")
    numbers = F.filter("added", lambda s: s["kind"] == "number")
    return rows.select("doc_id", "base", F.concat(contacts, without_overlap(numbers, contacts)).alias("added"))
