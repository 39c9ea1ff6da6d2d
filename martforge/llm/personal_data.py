"""Personal data in texts: exact patterns, and further spans learned by weak supervision.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers that are written
in full. Wider patterns propose candidates that those miss (a card number with a typing error, a
phone number without its country code, an address spelled "name (at) host"). No labels exist for
candidates, so simple labelers vote on each one: by its form, by lists of known prefixes and
endings, and by the words before it. Expectation-maximisation over the counts of vote patterns
estimates how reliable each labeler is; the votes weighted by that reliability then train a logistic
classifier, which decides on every candidate. Everything runs as Spark SQL expressions.
"""

from dataclasses import dataclass
from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.frames import free_name, let, stored

KINDS = ["email", "ip", "card", "phone"]
MARK = "\u0001"  # set around each match; a text's own marks are read as another control character
CONTEXT_CHARS = 40

# A run of these characters can only start a match where the run itself starts, or right behind the
# previous match. Saying so, and never giving characters back, keeps long runs linear.
LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
DIGIT_RUN = r"(?:\G|(?<![0-9]))[0-9]++"
PATTERNS = {
    "email": LOCAL_PART + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": DIGIT_RUN + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE_ADDRESS = LOCAL_PART + (r" ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++"
                             r"(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]++)*+")
WIDE_NUMBER = r"(?<![0-9A-Za-z])[0-9][0-9 ().-]{5,}[0-9](?![0-9A-Za-z])"

IP_PART = "0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
# Endings of common mail hosts, first digits of card issuers and of public number ranges.
MAIL_ENDINGS = r"\.(?:com|org|net|edu|gov|io|info|de|fr|es|it|uk|eu|ch|at|nl|pl|br|in|cn|jp)$"
CARD_PREFIXES = "^(?:4|5[1-5]|2[2-7]|3[47]|6)"
PHONE_PREFIXES = r"^(?:00|0[1-9]|\([0-9]+\))"
# Words that stand before each kind, in English, German, French and Spanish, and words that
# announce other numbers.
CONTEXT_WORDS = {
    "email": "mail|contact|kontakt|correo|courriel|write to",
    "ip": r"\bip\b|host|server|client|address|adresse",
    "card": "card|karte|carte|tarjeta|visa|master|credit|kredit|payment",
    "phone": r"phone|\btel|fax|mobil|call|anruf|appel|llam|handy",
}
OTHER_NUMBERS = r"isbn|issn|version|order|invoice|rechnung|facture|total|\bid\b|page|seite|http|="
REAL_SHARE = 0.2  # of the candidates, before their votes
# How often each labeler is expected to vote for, abstain and vote against: on personal data, and on the rest.
# Real card numbers among the candidates mostly fail their check digit too, or they would be exact matches;
# but few other numbers follow the word "card".
USUAL = {1: (0.4, 0.1), 0: (0.5, 0.5), -1: (0.1, 0.4)}
EXPECTED = {"form": USUAL, "check": {1: (0.1, 0.05), 0: (0.4, 0.25), -1: (0.5, 0.7)}, "known": USUAL,
            "context": {1: (0.5, 0.02), 0: (0.48, 0.78), -1: (0.02, 0.2)}}
LABELERS = list(EXPECTED)


def located(text: Column, pattern: str, kind: str) -> Column:
    """Matches of a pattern as structs of kind, start, end (code points), value and text before."""
    kind = F.lit(KINDS.index(kind))
    marked = F.regexp_replace(F.translate(text, MARK, "\u0002"), pattern, f"{MARK}$0{MARK}")

    def spans(pieces: Column) -> Column:
        """Every second piece is a match; the ones between are the text around it."""
        ends = F.aggregate(pieces, F.array(F.lit(0)), lambda ends, piece:
                           F.array_append(ends, F.element_at(ends, -1) + F.length(piece)))
        return let(ends, lambda ends: F.transform(
            F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)), lambda i: F.struct(
                kind.alias("kind"), F.get(ends, i).alias("start"), F.get(ends, i + 1).alias("end"),
                F.get(pieces, i).alias("value"),
                F.lower(F.right(F.get(pieces, i - 1), F.lit(CONTEXT_CHARS))).alias("before"))))

    # Without a match there is one piece, and the sequence above would run backwards.
    return let(F.split(marked, MARK), lambda pieces: F.when(F.size(pieces) > 1, spans(pieces))
               .otherwise(F.array()))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits carries a right check digit."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(number, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def exact_spans(text: Column) -> Column:
    """Spans of the four exact patterns, by kind and start. A match that fails its check is dropped."""
    n_digits = lambda s: F.length(digits(s["value"]))
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{IP_PART}\.{IP_PART}\.{IP_PART}\.{IP_PART}$"),
        "card": lambda s: n_digits(s).between(16, 19) & passes_luhn(digits(s["value"])),
        "phone": lambda s: n_digits(s).between(8, 15),
    }
    return F.concat(*[F.filter(located(text, PATTERNS[kind], kind), checks[kind]) for kind in KINDS])


def number_kind(value: Column) -> Column:
    """The kind that a wide number could be, by its form."""
    n = F.length(digits(value))
    return (F.when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), KINDS.index("ip"))
            .when(n.between(13, 19), KINDS.index("card")).when(n.between(7, 12), KINDS.index("phone")))


def candidate_spans(text: Column, exact: Column) -> Column:
    """Spans of the wide patterns that touch no exact span."""
    numbers = F.transform(located(text, WIDE_NUMBER, "phone"),
                          lambda s: s.withField("kind", number_kind(s["value"])))
    wide = F.concat(located(text, WIDE_ADDRESS, "email"), F.filter(numbers, lambda s: s["kind"].isNotNull()))
    return let(exact, lambda exact: F.filter(wide, lambda s: ~F.exists(
        exact, lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))))


def by_kind(span: Column, choices: dict[str, Column]) -> Column:
    chosen = F.lit(None)
    for kind, value in choices.items():
        chosen = F.when(span["kind"] == KINDS.index(kind), value).otherwise(chosen)
    return chosen


def votes(span: Column) -> dict[str, Column]:
    """Each labeler's vote on a span: 1 personal data, -1 something else, 0 no opinion."""
    value, before, number = span["value"], span["before"], digits(span["value"])
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    form = by_kind(span, {
        "email": vote(value.rlike(r"(\.|dot[)\]] ?)[A-Za-z]{2,}$"), ~value.rlike("[A-Za-z]")),
        "ip": vote(F.lit(False), F.lit(True)),  # a part above 255: the exact pattern has the others
        "card": vote(F.length(number).between(15, 16), value.contains("(") | value.contains(".")),
        "phone": vote(F.length(number).between(9, 11), value.rlike(r"^[0-9]+(\.[0-9]+)?$"))})
    known = by_kind(span, {
        "email": vote(F.lower(value).rlike(MAIL_ENDINGS), F.lit(False)),
        "ip": vote(F.lit(False), value.rlike(r"^0|\.0[0-9]")),
        "card": vote(number.rlike(CARD_PREFIXES), ~number.rlike(CARD_PREFIXES)),
        "phone": vote(value.rlike(PHONE_PREFIXES), number.rlike("^(19|20)[0-9]{2}"))})
    check = by_kind(span, {"card": F.when(passes_luhn(number), 1).otherwise(-1)})
    words = by_kind(span, {kind: before.rlike(CONTEXT_WORDS[kind]) for kind in KINDS})
    return {"form": form, "check": F.coalesce(check, F.lit(0)), "known": known, "context": vote(words, before.rlike(OTHER_NUMBERS))}


def features(span: Column) -> dict[str, Column]:
    """What the span classifier sees: kind, votes, and how the value is written."""
    found = {f"is_{kind}": (span["kind"] == i).cast("double") for i, kind in enumerate(KINDS)}
    for name, vote in votes(span).items():
        found |= {f"{name}_for": (vote == 1).cast("double"), f"{name}_against": (vote == -1).cast("double")}
    return found | {"grouped": span["value"].rlike("[ -]").cast("double")}


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], certain: list[tuple[tuple[int | None, ...], int]] = (),
                  expected=tuple(EXPECTED.values()), rounds: int = 50) -> tuple[float, list[dict]]:
    """Expectation-maximisation over counted vote patterns.

    Returns the log odds of personal data before any vote, and per labeler the log-likelihood ratio
    of each vote. ``certain`` counts the votes on spans that surely are personal data (None: the labeler
    is not judged by them); together they weigh no more than the candidates. Labelers are taken to be
    independent given the truth. What is expected of them counts like a tenth as many further spans, and the
    share of real candidates is given, so that many like candidates can't talk each other into being real.
    """
    total = sum(n for _, n in patterns)
    weight = min(1.0, total / max(sum(n for _, n in certain), 1))
    belief = max(0.1 * total, 3.0)
    prior = log(REAL_SHARE / (1 - REAL_SHARE))
    ratios = [{vote: log(yes / no) for vote, (yes, no) in usual.items()} for usual in expected]
    for _ in range(rounds):
        truth = [1 / (1 + exp(-prior - sum(r[v] for r, v in zip(ratios, pattern)))) for pattern, _ in patterns]
        yes = sum(p * n for p, (_, n) in zip(truth, patterns))
        for at, ratio in enumerate(ratios):
            sure = sum(weight * n for pattern, n in certain if pattern[at] is not None)
            for vote, (expected_yes, expected_no) in expected[at].items():
                real = sum(p * n for p, (pattern, n) in zip(truth, patterns) if pattern[at] == vote)
                other = sum((1 - p) * n for p, (pattern, n) in zip(truth, patterns) if pattern[at] == vote)
                real += sum(weight * n for pattern, n in certain if pattern[at] == vote)
                ratio[vote] = (log((real + belief * expected_yes) / (yes + sure + belief))
                               - log((other + belief * expected_no) / (total - yes + belief)))
    return prior, ratios


@dataclass
class SpanClassifier:
    """A logistic model over ``features``; without weights it accepts nothing."""

    intercept: float
    weights: dict[str, float]

    def accepts(self, span: Column) -> Column:
        if not self.weights:
            return F.lit(False)
        seen = features(span)
        return sum((seen[name] * weight for name, weight in self.weights.items()), F.lit(self.intercept)) > 0


def train_classifier(found: DataFrame) -> SpanClassifier:
    """Learn from the ``exact`` and ``candidates`` spans of all documents.

    Only counts of equal votes and features reach the driver, at most a few thousand rows however
    large the table is. Without candidates the classifier accepts nothing.
    """
    span = F.col("span")
    seen = found.select(F.explode("candidates").alias("span")).select(
        *[v.alias(f"vote_{n}") for n, v in votes(span).items()], *[f.alias(n) for n, f in features(span).items()])
    counted = seen.groupBy(*seen.columns).count().collect()
    if not counted:
        return SpanClassifier(0.0, {})
    patterns = {}
    for row in counted:
        pattern = tuple(row[f"vote_{name}"] for name in LABELERS)
        patterns[pattern] = patterns.get(pattern, 0) + row["count"]
    # Exact spans passed their checks to become exact: they say nothing of how often real data fails one.
    sure = found.select(F.explode("exact").alias("span")).select(
        *[v.alias(n) for n, v in votes(span).items() if n != "check"])
    certain = [(tuple(row.asDict().get(name) for name in LABELERS), row["count"])
               for row in sure.groupBy(*sure.columns).count().collect()]
    prior, ratios = reliabilities(list(patterns.items()), certain)
    names = list(features(span))
    examples = []
    for row in counted:
        odds = prior + sum(r[row[f"vote_{name}"]] for r, name in zip(ratios, LABELERS))
        p = 1 / (1 + exp(-odds))
        seen = [row[name] for name in names]
        examples += [(1.0, p * row["count"], *seen), (0.0, (1 - p) * row["count"], *seen)]
    table = found.sparkSession.createDataFrame(examples, ["label", "weight", *names]).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(table))
    return SpanClassifier(float(model.intercept), dict(zip(names, map(float, model.coefficients))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``exact`` and ``added`` spans.

    A span is a struct of kind (index into ``KINDS``), start, end (in code points, end exclusive),
    value and the text before it. Exact spans may overlap across kinds; added ones touch no exact
    span. NULL and empty texts have no spans. Repeated rows are searched one by one; other columns
    are not read.
    """
    exact = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "exact", exact_spans(F.col("text")))
    found = stored(exact.select("doc_id", "exact", candidate_spans(F.col("text"), F.col("exact"))
                                .alias("candidates")), "personal-data")
    classifier = train_classifier(found)
    return found.select("doc_id", "exact", F.filter("candidates", classifier.accepts).alias("added"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, such as ``[EMAIL]``.

    Spans that overlap are replaced together, by the kind of the longest of them (the first of equals).
    """
    tags = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
        (s["end"] - s["start"]).alias("longest"))))

    def merge(ranges: Column, s: Column) -> Column:
        last = F.element_at(ranges, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"),
                          F.when(s["longest"] > last["longest"], s["kind"]).otherwise(last["kind"]).alias("kind"),
                          F.greatest(last["longest"], s["longest"]).alias("longest"))
        return F.when(s["start"] < last["end"], F.concat(F.slice(ranges, 1, F.size(ranges) - 1), F.array(joined))
                      ).otherwise(F.concat(ranges, F.array(s)))

    ranges = F.aggregate(F.slice(in_order, 2, F.size(in_order)), F.slice(in_order, 1, 1), merge)
    # From the last to the first, so that earlier offsets stay right.
    return F.aggregate(F.reverse(ranges), text, lambda done, s: F.overlay(
        done, F.get(tags, s["kind"]), s["start"] + 1, s["end"] - s["start"]))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; a NULL text stays NULL."""
    spans = free_name(docs, "spans")
    exact = docs.withColumn(spans, exact_spans(F.col("text")))
    found = exact.select(F.col(spans).alias("exact"), candidate_spans(F.col("text"), F.col(spans)).alias("candidates"))
    classifier = train_classifier(stored(found.where("size(exact) > 0 or size(candidates) > 0"), "personal-data"))
    added = F.filter(candidate_spans(F.col("text"), F.col(spans)), classifier.accepts)
    both = exact.withColumn(spans, F.concat(spans, added))
    return both.withColumn("text", F.when(F.size(spans) > 0, masked(F.col("text"), F.col(spans)))
                           .otherwise(F.col("text"))).select(*docs.columns)
