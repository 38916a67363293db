"""Find personal data by weak supervision: many weak labelers, no labelled data.

Patterns propose candidate spans: strict ones for e-mail addresses, IP addresses, payment
cards and telephone numbers, and loose ones for other spellings (``ann (at) example (dot)
com``, ``(212) 555-0142``), for account numbers and for secrets such as access tokens. Each
candidate is judged by labelers that may abstain: the checks of its kind, a gazetteer of known
values, the words before the span, and the span's form. Expectation-maximisation estimates from their agreement how reliable each
labeler is for each kind, and how likely each candidate is real. A span classifier is then
trained on these likelihoods. It sees the form and the surroundings of a span, so that it
also judges spans on which most labelers abstain.

Spans that pass their strict pattern and checks are always kept. The classifier adds loose
ones that do not overlap them, unless they are known to be something else or the words before
them say so (``commit 9f8a...``); strict matches that fail the checks only serve as counter-examples.
A long number that fails the check sum of cards can still be found as an account number.

Labelling, counting and scoring are column expressions. Only counts per combination of votes
and features reach the driver; there are a few hundred combinations, whatever the corpus.

Defined results for odd input: a null or empty text has no spans; repeated rows get equal
results; an empty table gives an empty table; input columns named like an added column are
replaced. Positions are code points from 0, with the end exclusive.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from math import exp, log

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skuflow.llm.tables import stage, without

KINDS = ("email", "ip", "card", "phone")
#: Kinds without a strict pattern: only the classifier finds them.
JUDGED_KINDS = ("account", "secret")

# Repeats are possessive where nothing after them could match otherwise, so that very long
# runs need no recursion; a match starts at the start of a run or where the last one ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?=(?:[\x20-]?[0-9]){12})(?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?[(\[] ?dot ?[)\]] ?[A-Za-z0-9-]{1,63}+){1,8}+",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|[.-][0-9])",
    "account": r"(?<![A-Za-z0-9_.,+-])[0-9]{10,19}+(?![A-Za-z0-9_]|[.,-][0-9])",
    "secret": r"(?<![A-Za-z0-9_+-])(?=[A-Za-z_+-]{0,40}+[0-9])(?=[0-9_+-]{0,40}+[A-Za-z])[A-Za-z0-9_+-]{20,}+",
}

#: Surroundings of a span that the labelers and the classifier see, in code points.
CONTEXT = 24
#: Words before a span that speak for and against its kind.
SPEAKS_FOR = {
    "email": "mail|contact|write|address|reach", "ip": "ip|host|server|login|client|address",
    "card": "card|visa|mastercard|amex|credit|debit|payment", "phone": "phone|tel|call|mobile|cell|fax|contact|number",
    "account": "account|customer|member|passport|policy|card|iban", "secret": "token|secret|password|passwd|key|auth|bearer",
}
SPEAKS_AGAINST = {
    "email": "git|ssh|package", "ip": "version|release|section|chapter|build",
    "card": "token|key|hash|isbn|order|invoice|serial|id", "phone": "isbn|order|invoice|part|serial|version",
    "account": "isbn|order|invoice|part|serial|size|bytes|population", "secret": "commit|revision|checksum|digest|md5|sha1|sha256|version|id",
}
#: Known values: reserved names, address ranges that name no person's machine, ranges of card
#: issuers, prefixes of access tokens, times in seconds or milliseconds, and placeholders.
KNOWN_REAL = {
    "email": r"\.(com|org|net|edu|gov|de|fr|es|uk|eu)$", "card": r"^(3[47]|4|5[1-5]|2[2-7]|6)", "phone": r"^\+?[1-9]",
    "account": r"^(3[47][0-9]{13}|(4|5[1-5]|2[2-7]|6)[0-9]{14,15})$", "secret": r"^(AKIA|gh[opsu]_|sk-|xox[abp]-|eyJ)",
}
KNOWN_UNREAL = {
    "email": r"\.(png|jpg|gif|js|css|py)$", "ip": r"^(0|10|127|255|192\.168)\.", "card": r"^(0+|1+)$", "phone": r"^\+?0{3}",
    "account": r"^(1[0-9]{9}|1[0-9]{12}|(19|20)[0-9]{2}(0[1-9]|1[0-2])[0-3][0-9]([0-9]{2}|[0-9]{4}|[0-9]{6}))$",
    "secret": r"(?i)example|sample|placeholder|changeme|your|xxxx",
}
USUAL_FORM = {
    "email": r"^[^@]{2,40}(@| ?[(\[])", "ip": r"^([1-9][0-9]{0,2}\.){3}[0-9]{1,3}$",
    "card": r"^([0-9]{4}[ -]?){3}[0-9]{4}$|^[0-9]{15}$", "phone": r"^(\+[0-9]{1,3}[ .-]?)?[(]?[0-9]{2,4}[)]?[ .-]?[0-9]{3}",
    "account": r"^[0-9]{12,}$", "secret": r"^(?!.*[A-Za-z]{8})(?=(.*[0-9]){4})",
}

LABELERS = ("checks", "known", "context", "form")
#: Positions are summed over so many parts of a text at a time.
RUN = 256
#: What the span classifier sees: three votes, the kind of character on either side, and the number of digits.
FEATURES = ("known", "context", "form", "before", "after", "digits")
ROUNDS = 50
THRESHOLD = 0.9


def _luhn(digits: Column) -> Column:
    """Whether the digits of a text pass the check sum of payment cards."""
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    places = F.split(F.reverse(digits), "")
    total = F.aggregate(
        F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(doubled, d.cast("int")))),
        F.lit(0), lambda done, value: done + value,
    )
    return total % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    """The checks that a match of a strict pattern must pass."""
    if kind == "email":
        return F.lit(True)
    if kind in JUDGED_KINDS:  # few different characters make a filler, not a number or key of someone
        return F.size(F.array_distinct(F.split(value, ""))) >= 5
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)


def _parts(text: Column, pattern: str) -> Column:
    """The text cut at its leftmost matches; every second part is a match."""
    return F.split(F.regexp_replace(F.translate(text, "\x01", "\x02"), f"(?:{pattern})", "\x01$0\x01"), "\x01")


def _starts(parts: Column) -> Column:
    """Where each part starts, in runs: that of part n is item n % RUN of run n / RUN.

    Appending copies an array, so one array for all parts would take quadratic time.
    """
    def run(n: Column) -> Column:
        return F.slice(parts, n * RUN + 1, F.lit(RUN))

    numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / RUN).cast("int"))
    lengths = F.transform(numbers, lambda n: F.aggregate(run(n), F.lit(0), lambda done, part: done + F.length(part)))

    def append(starts: Column, length: Column) -> Column:
        return F.array_append(starts, F.element_at(starts, -1) + length)

    firsts = F.aggregate(lengths, F.array(F.lit(0)), append)
    return F.transform(firsts, lambda first, n: F.aggregate(run(n), F.array(first), lambda starts, part: append(starts, F.length(part))))


def _vote(real: Column, unreal: Column) -> Column:
    """A labeler's vote: 1 (real), 0 (not) or - (abstains)."""
    return F.when(unreal, "0").when(real, "1").otherwise("-")


def _found(pattern: str | None, value: Column) -> Column:
    return value.rlike(pattern) if pattern else F.lit(False)


def _side(character: Column) -> Column:
    return (
        F.when(character == "", "end").when(character.rlike(r"\s"), "space").when(character.rlike(r"\pL"), "letter")
        .when(character.rlike("[0-9]"), "digit").otherwise("sign")
    )


def _candidates(parts: Column, starts: Column, kind: str, strict: bool) -> Column:
    """Matches of a pattern with the labelers' votes and the classifier's features."""

    def judge(n: Column) -> Column:
        value, start = F.get(parts, n), F.get(F.get(starts, F.floor(n / RUN).cast("int")), n % RUN)
        before = F.lower(F.right(F.get(parts, n - 1), F.lit(CONTEXT)))
        checked = strict or kind in JUDGED_KINDS
        passes = _passes(kind, value) if checked else F.lit(False)
        votes = {
            "checks": F.when(passes, "1").otherwise("0") if checked else F.lit("-"),
            "known": _vote(_found(KNOWN_REAL.get(kind), value), _found(KNOWN_UNREAL[kind], value)),
            "context": _vote(before.rlike(rf"\b({SPEAKS_FOR[kind]})\b"), before.rlike(rf"\b({SPEAKS_AGAINST[kind]})\b")),
            "form": F.when(value.rlike(USUAL_FORM[kind]), "1").otherwise("0"),
            "before": _side(F.right(before, F.lit(1))),
            "after": _side(F.left(F.get(parts, n + 1), F.lit(1))),
            "digits": F.least(F.length(F.regexp_replace(value, "[^0-9]", "")), F.lit(20)).cast("string"),
        }
        return F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), F.lit(strict).alias("strict"),
            *[vote.alias(name) for name, vote in votes.items()],
        )

    return F.transform(F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: n % 2 == 1), judge)


def find_candidates(docs: DataFrame) -> DataFrame:
    """`docs` without text, with the array `candidates` of possible spans, judged by all labelers."""
    text = F.coalesce("text", F.lit(""))
    patterns = [(kind, pattern, found is STRICT) for found in (STRICT, LOOSE) for kind, pattern in found.items()]
    parts, starts = ([f"__{name}_{n}" for n in range(len(patterns))] for name in ("parts", "starts"))
    # Columns of their own are computed once, where an expression inside a lambda is computed for every item.
    cut = docs.withColumns({name: _parts(text, pattern) for name, (_, pattern, _) in zip(parts, patterns)}).drop("text")
    placed = cut.withColumns({to: _starts(F.col(name)) for to, name in zip(starts, parts)})
    judged = [_candidates(F.col(p), F.col(s), kind, strict) for p, s, (kind, _, strict) in zip(parts, starts, patterns)]
    return placed.withColumn("candidates", F.concat(*judged)).drop(*parts, *starts)


def estimate_real(votes: Iterable[tuple[str, int]]) -> dict[str, float]:
    """How likely a candidate with each combination of votes is real, by expectation-maximisation.

    `votes` are combinations (one character per labeler) with their counts. A labeler is
    described by how often it says 1 of real and of other candidates, if it votes at all.
    """
    votes = sorted(votes)
    says_one = {True: [0.8] * len(LABELERS), False: [0.2] * len(LABELERS)}
    share, real = 0.5, {}
    for _ in range(ROUNDS):
        for combination, _count in votes:
            odds = log(share / (1 - share))
            for at, vote in enumerate(combination):
                if vote != "-":
                    hit, miss = says_one[True][at], says_one[False][at]
                    odds += log(hit / miss) if vote == "1" else log((1 - hit) / (1 - miss))
            real[combination] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
        total = sum(count for _, count in votes)
        share = (1 + sum(real[c] * n for c, n in votes)) / (2 + total)
        for is_real, rates in says_one.items():
            for at in range(len(LABELERS)):
                weight = {c: n * (real[c] if is_real else 1 - real[c]) for c, n in votes if c[at] != "-"}
                ones = sum(w for c, w in weight.items() if c[at] == "1")
                # Two made-up votes keep a labeler from becoming certain, and say which way it leans.
                rates[at] = (ones + (1.6 if is_real else 0.4)) / (sum(weight.values()) + 2)
    return real


def train_classifier(counted: Iterable[Row]) -> dict[str, float]:
    """Log-odds of each ``kind:feature:value``, and of each ``kind``, learned from the estimates."""
    by_kind: dict[str, list[Row]] = defaultdict(list)
    for row in counted:
        by_kind[row["kind"]].append(row)
    weights = {}
    for kind, rows in sorted(by_kind.items()):
        votes: dict[str, int] = defaultdict(int)
        for row in rows:
            votes["".join(row[name] for name in LABELERS)] += row["count"]
        real = estimate_real(votes.items())
        totals, seen = [1.0, 1.0], defaultdict(lambda: [0.5, 0.5])
        for row in rows:
            likely = real["".join(row[name] for name in LABELERS)]
            for side, weight in enumerate((1 - likely, likely)):
                totals[side] += weight * row["count"]
                for name in FEATURES:
                    seen[f"{kind}:{name}:{row[name]}"][side] += weight * row["count"]
        weights[kind] = log(totals[1] / totals[0])
        weights |= {key: log(counts[1] / totals[1]) - log(counts[0] / totals[0]) for key, counts in seen.items()}
    return weights


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` without text, with the array `found`: kind, start, end, and whether the strict pattern found it.

    Spans are ordered by kind (as in `KINDS`, then `JUDGED_KINDS`), then start.
    """
    judged = stage(find_candidates(without(docs, ["found", "candidates"])), "personal_data")
    counted = (
        judged.select(F.explode("candidates").alias("c")).select("c.*")
        .groupBy("kind", *dict.fromkeys([*LABELERS, *FEATURES])).count().collect()
    )
    weights = train_classifier(counted)
    known = F.create_map(*[F.lit(x) for item in (weights or {"": 0.0}).items() for x in item])
    base = F.filter("candidates", lambda c: c["strict"] & (c["checks"] == "1"))

    def likely(c: Column) -> Column:
        keys = [c["kind"], *[F.concat_ws(":", c["kind"], F.lit(name), c[name]) for name in FEATURES]]
        return sum([F.coalesce(F.try_element_at(known, key), F.lit(0.0)) for key in keys], F.lit(0.0)) >= log(threshold / (1 - threshold))

    def apart(c: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))

    def spoken_against(c: Column) -> Column:
        return (c["known"] == "0") | (c["context"] == "0")

    added = F.filter("candidates", lambda c: ~c["strict"] & ~spoken_against(c) & apart(c) & likely(c))
    order = F.array(*map(F.lit, KINDS + JUDGED_KINDS))
    spans = F.array_sort(F.transform(F.concat("base", added), lambda c: F.struct(
        F.array_position(order, c["kind"]).alias("nth"), c["start"].alias("start"), c["end"].alias("end"),
        c["kind"].alias("kind"), c["strict"].alias("strict"),
    )))
    return judged.withColumn("base", base).withColumn("found", spans).drop("base", "candidates")


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: spans found by strict patterns, counted by kind and digested, and all spans as text.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans and n_spans. Spans are
    written as kind:start:end and joined by commas; n_spans counts those of the classifier, too.
    """
    found = find_personal_data(docs.select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("found", lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written(strict), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"), F.size("found").cast("long").alias("n_spans"),
    )
