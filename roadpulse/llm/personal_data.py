"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers and secrets.

Data of a strict form (``BASE_FORMS``) is always reported.  Beyond it, looser candidates (numbers, addresses and
keys in other spellings) are judged by weak supervision: regular expressions, word lists and the words around
a candidate each vote for or against it or abstain; expectation-maximisation over all candidates of the table
estimates how reliable each voter is and how likely each candidate is personal data; and a logistic classifier of
spans learns from those likelihoods what to report.

Texts are only scanned by built-in functions.  What reaches the driver is the number of candidates for each
combination of kind, length class and votes, at most ``4 * 3 * 3 ** 5`` rows whatever the table.

Defined results: null and empty texts hold nothing; positions count characters from 0 and ends are exclusive;
spans of different strict forms may overlap, added ones overlap none of them; repeated rows are read alike;
without candidates nothing is added.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.arrays import running_sums
from roadpulse.llm.common import stored, whole_text

# Strict forms by kind.  Quantifiers give nothing back and addresses start only where a word starts or the last match
# ended, so that a long run of letters or digits is read once.
BASE_FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_IN_RANGE = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# Looser candidates: addresses with letters of any alphabet or a spelt-out sign, long keys, and grouped digits.
KINDS = ("email", "card", "phone", "secret")
CANDIDATE = "|".join([
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+(?:@|\x20?[(\[]at[)\]]\x20?)[\p{L}\p{N}-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\p{L}\p{N}-]++)++",
    r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]*+[0-9])[A-Za-z0-9_/+=-]{20,}+",
    r"(?<![\p{L}\p{N}])\(?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+(?![\p{L}\p{N}])",
])

# Words before a candidate that announce personal data, and words that announce some other number or key.
PERSONAL_WORDS = (
    "account api call card carte cell compte contact contacto contraseña correo courriel credential cuenta email fax handy iban"
    " karte key konto kontakt mail mobile móvil password passwort passport phone portable secret ssn tarjeta tel telefon"
    " teléfono téléphone token visa whatsapp"
).split()
OTHER_WORDS = (
    "article artikel artículo bestellung chapter checksum commit commande digest doi edition figure hash isbn issn md5 model"
    " order page pages part pedido rev revision section seite serial sha sha1 sha256 sku table uuid version volume year"
).split()
# Given names, endings of host names and beginnings of access keys that tell a person, an address or a key.
GIVEN_NAMES = (
    "ana anna antonio carlos carmen christine claude david elena emma francisco hans jean john jose josé juan julia karl laura"
    " louis luis maria maría marie mary michael michel monika paul peter pierre robert sophie thomas william"
).split()
HOST_ENDINGS = "ch com de edu es eu fr gov info io mx net org uk us".split()
KEY_BEGINNINGS = "AKIA eyJ ghp_ github_pat_ glpat- pk_ sk- sk_ xoxb- xoxp-".split()

ABSTAIN, AGAINST, IN_FAVOUR = 0, 1, 2
VOTERS = ("form", "list", "words", "label", "variety")
LENGTH_CLASSES = (12, 24)


def with_matches(df: DataFrame, patterns: dict[str, str], text_column: str = "text") -> DataFrame:
    """``df`` with a column for each pattern that says where it matches, from left to right: an array of ``(start, end,
    found, before, after)`` with up to 40 characters before and 12 after each match.

    The steps are columns of their own because what a lambda refers to is worked out again for every element.
    """
    names, text = list(patterns), F.col(text_column)
    others = [c for c in df.columns if c != text_column]
    found = df.select(*df.columns, *[F.regexp_extract_all(text, F.lit(patterns[n]), F.lit(0)).alias(n) for n in names])
    gaps = found.select(*others, *names, *[F.when(F.size(n) > 0, F.split(text, patterns[n], -1)).alias(f"{n}_gaps") for n in names])
    lengths = gaps.select("*", *[F.zip_with(n, F.slice(f"{n}_gaps", 1, F.size(n)), lambda m, gap: F.char_length(m) + F.char_length(gap))
                                 .alias(f"{n}_lengths") for n in names])
    ends = lengths.select(*gaps.columns, *[running_sums(F.col(f"{n}_lengths")).alias(f"{n}_ends") for n in names])
    nothing = F.array().cast("array<struct<start: int, end: int, found: string, before: string, after: string>>")
    return ends.select(*others, *[F.coalesce(_spans(n, f"{n}_gaps", f"{n}_ends"), nothing).alias(n) for n in names])


def _spans(found: str, gaps: str, ends: str) -> Column:
    spans = F.transform(found, lambda m, i: F.struct(
        (F.get(ends, i) - F.char_length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("found"),
        F.substring(F.get(gaps, i), -40, 40).alias("before"), F.substring(F.get(gaps, i + 1), 1, 12).alias("after")))
    return F.when(F.size(found) > 0, spans)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(number)), F.lit(0), add) % 10 == 0


def _is_card(found: Column) -> Column:
    number = digits(found)
    return F.when(F.char_length(number).between(16, 19), passes_luhn(number)).otherwise(False)


_HOLDS: dict[str, Callable[[Column], Column]] = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: found.rlike(IP_IN_RANGE),
    "card": _is_card,
    "phone": lambda found: F.char_length(digits(found)).between(8, 15),
}


def base_spans(kind: str) -> Column:
    """The sound ones of a strict form's matches, as an array of ``(kind, start, end)``."""
    sound = F.filter(kind, lambda m: _HOLDS[kind](m["found"]))
    return F.transform(sound, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _any_of(words: list[str]) -> str:
    return "|".join(words)


def _vote(in_favour: Column, against: Column | None = None) -> Column:
    vote = F.when(in_favour, IN_FAVOUR)
    return (vote if against is None else vote.when(against, AGAINST)).otherwise(ABSTAIN)


def judged(m: Column) -> Column:
    """A candidate with its kind, its length class and what each voter says of it."""
    found, before = m["found"], F.lower(m["before"])
    number, size = digits(found), F.char_length(found)
    n = F.char_length(number)
    kind = (F.when(found.rlike(r"@|[(\[]at[)\]]"), "email").when(found.rlike(r"\p{L}"), "secret")
            .when(n >= 16, "card").otherwise("phone"))
    variety = F.size(F.array_distinct(F.split(F.substring(found, 1, 64), "")))
    date_or_amount = found.rlike(r"^\(?(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}\b|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}\b|[0-9]{1,3}(?:[.\x20][0-9]{3})+$)")
    proper = (F.when(kind == "email", F.lit(True)).when(kind == "secret", found.rlike("[A-Za-z]") & (n >= 4) & (size >= 32))
              .when(kind == "card", _is_card(found)).otherwise(n.between(9, 15) & found.rlike(r"[0-9][\x20()./-]+[0-9]")))
    known = (F.when(kind == "email", found.rlike(rf"(?i)(?:{_any_of(HOST_ENDINGS)})$"))
             .when(kind == "secret", found.rlike(rf"^(?:{_any_of(KEY_BEGINNINGS)})")).otherwise(False))
    near = r"(?<!\p{L})(?:%s)(?!\p{L})[^\p{L}]*(?:\p{L}+[^\p{L}]+){0,2}$"
    votes = {
        "form": _vote(proper & ~date_or_amount, date_or_amount | ((kind == "card") & ~proper)),
        "list": _vote(known | before.rlike(near % _any_of(GIVEN_NAMES))),
        "words": _vote(before.rlike(near % _any_of(PERSONAL_WORDS)), before.rlike(near % _any_of(OTHER_WORDS))),
        "label": _vote(before.rlike("[:=]\\s*[\"'(]?$"), m["after"].rlike(r"^\s?(?:%|[$€£]|km|kg|mm|cm)")),
        "variety": _vote(variety >= 6, variety <= 3),
    }
    length_class = sum(F.when(size >= least, 1).otherwise(0) for least in LENGTH_CLASSES)
    return F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"), length_class.alias("length"),
                    *[votes[voter].alias(voter) for voter in VOTERS])


def estimate(counts: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> list[float]:
    """The chance that candidates are personal data, for every combination of votes with its number.

    Expectation-maximisation: voters are taken to err independently.  Chances start from the balance of votes;
    then each voter's habits are estimated from the chances, and the chances from the habits, in turn.
    """
    chances = []
    for votes, _ in counts:
        balance = votes.count(IN_FAVOUR) - votes.count(AGAINST)
        chances.append(1 / (1 + math.exp(1 - balance)))
    for _ in range(rounds):
        total = sum(n for _, n in counts)
        share = (1 + sum(n * p for (_, n), p in zip(counts, chances, strict=True))) / (2 + total)
        # One candidate judged rightly by every voter counts in advance, which also tells the two classes apart.
        habits = [[[1.0, 1.0, 2.0], [1.0, 2.0, 1.0]] for _ in VOTERS]
        for (votes, n), p in zip(counts, chances, strict=True):
            for habit, vote in zip(habits, votes, strict=True):
                habit[0][vote] += n * p
                habit[1][vote] += n * (1 - p)
        odds = [[math.log(yes[v] / sum(yes)) - math.log(no[v] / sum(no)) for v in range(3)] for yes, no in habits]
        prior = math.log(share / (1 - share))
        sums = [prior + sum(odd[vote] for odd, vote in zip(odds, votes, strict=True)) for votes, _ in counts]
        chances = [1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums]
    return chances


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights of what ``judged`` says of a candidate, by column and value."""
    bias: float
    weights: dict[tuple[str, object], float]

    def accepts(self, candidate: Column) -> Column:
        total = F.lit(self.bias)
        for (column, value), weight in self.weights.items():
            total = total + F.when(candidate[column] == F.lit(value), weight).otherwise(0.0)
        return total > 0


def fit_classifier(rows: list[tuple[dict, float, float]], steps: int = 300, penalty: float = 1.0) -> SpanClassifier:
    """Learn from ``(columns, number of candidates, chance)``."""
    features = sorted({item for columns, _, _ in rows for item in columns.items()}, key=str)
    bias, weights, total = 0.0, dict.fromkeys(features, 0.0), sum(n for _, n, _ in rows)
    rate = 4 / (2 + len(VOTERS) + 1)
    for _ in range(steps):
        slopes, shift = {f: -penalty * w / total for f, w in weights.items()}, 0.0
        for columns, n, chance in rows:
            logit = bias + sum(weights[item] for item in columns.items())
            error = n / total * (chance - 1 / (1 + math.exp(-max(-30.0, min(30.0, logit)))))
            shift += error
            for item in columns.items():
                slopes[item] += error
        bias += rate * shift
        for f in features:
            weights[f] += rate * slopes[f]
    return SpanClassifier(bias, weights)


def fit(candidates: DataFrame) -> SpanClassifier | None:
    """Learn from a column ``candidates`` of judged candidates; None if there are none."""
    columns = ["kind", "length", *VOTERS]
    judged_rows = candidates.select(F.explode("candidates").alias("c")).groupBy(*[F.col(f"c.{c}").alias(c) for c in columns])
    rows = judged_rows.count().orderBy(*columns).collect()
    if not rows:
        return None
    chances = estimate([(tuple(row[v] for v in VOTERS), row["count"]) for row in rows])
    return fit_classifier([({c: row[c] for c in columns}, row["count"], p) for row, p in zip(rows, chances, strict=True)])


def find_personal_data(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (its columns ``keep``, by default all) with ``base`` and ``spans``, arrays of ``(kind, start, end)`` in
    order of kind and start: the strict forms alone, and everything found."""
    kept = [docs[f"`{c}`"] for c in (docs.columns if keep is None else keep)]
    text = whole_text(F.col(text_column))
    given = docs.select(F.struct(*kept).alias("row"), text.alias("text"))
    scanned = with_matches(given, {**BASE_FORMS, "candidates": CANDIDATE})
    scanned = stored(scanned.select("row", F.concat(*map(base_spans, BASE_FORMS)).alias("base"),
                                    F.transform("candidates", judged).alias("candidates")), "personal-data")
    classifier = fit(scanned)
    if classifier is None:
        return scanned.select("row.*", "base", F.col("base").alias("spans"))
    free = F.filter(F.filter("candidates", classifier.accepts), lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (b["end"] > c["start"])))
    added = F.transform(free, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    found = scanned.select("row", "base", F.concat("base", added).alias("everything"))
    order = [*BASE_FORMS, *(kind for kind in KINDS if kind not in BASE_FORMS)]
    in_order = F.flatten(F.array(*[F.array_sort(of_kind(F.col("everything"), kind)) for kind in order]))
    return found.select("row.*", "base", in_order.alias("spans"))
