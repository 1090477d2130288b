"""Finding secrets in text: known forms, and strings whose characters look random.

Long runs of key characters are candidates. Each candidate has a character
class (hexadecimal, letters of one case or both, with digits or without) with
its own threshold. A
window slides over the candidate; the Shannon entropy inside it follows from the
counts of the character that enters and the one that leaves. Candidates whose
most random window passes the threshold are reported unless an allow-list
explains them. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.texts import read_documents

# Known forms, in the order in which their kinds are listed: pattern and a condition on the match.
ASSIGN = (r"""(?:(?i)(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
# Runs that may be keys of no known form.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Bits per character that the most random window must reach, by the first class that fits. With digits, about one random
# key of 20 characters in 200 stays below. Letters alone need more than most long words and joined names have.
BITS = {"^(?:[0-9a-f]+|[0-9A-F]+)$": 3.0, "^(?:[a-z]+|[A-Z]+)$": 3.85, "^[A-Za-z]+$": 4.0,
        "^(?:[^A-Z]+|[^a-z]+)$": 3.3, "": 3.55}
# Candidates that are explained: UUIDs, runs of digits, words joined by marks, placeholders, alphabets. All are single runs of
# characters, so the longest text costs no stack.
ALLOWED = (r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^[0-9_=+/-]+$|^[A-Za-z]*[_=+/-][A-Za-z_=+/-]*$"
           r"|(?i:example|placeholder|changeme|xxxx|0123456789|abcdefgh)")
# Paths and names whose words may end in up to four digits: how they begin, and what they never hold.
NUMBERED = r"^[A-Za-z]+[0-9]{0,4}[_=+/-]"
NOT_NUMBERED = r"[0-9][A-Za-z]|[0-9]{5}|[_=+/-][0-9]+[^0-9]"

SPAN = "struct<kind:string,start:long,end:long,match:string>"


def spans(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost matches of a pattern that don't overlap, as ``SPAN`` with offsets in code points.

    The text between two matches gives the offset of the later one.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("match")))).alias("found"))

    none = F.lit([]).cast(f"array<{SPAN}>")
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda p: p["match"].isNotNull())
    folded = F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), step)
    return F.when(text.rlike(pattern), folded["found"]).otherwise(none)


def window_entropy(word: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    Holds the count of each character in the window as a map entry by its place
    in the word's own alphabet, and the sum of n * log2(n) over them.
    """
    chars = F.split(word, "")
    alphabet = F.array_distinct(chars)
    zero = F.lit(0.0)

    def term(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n)).otherwise(zero)

    def moved(state: Column, char: Column, by: int) -> Column:
        """The counts and their sum after one character enters or leaves."""
        place = F.array_position(alphabet, char)
        before = F.element_at(state["counts"], place.cast("int"))
        return F.struct(F.transform(state["counts"], lambda n, i: n + F.when(i + 1 == place, by).otherwise(0)).alias("counts"),
                        (state["sum"] + term(before + by) - term(before)).alias("sum"), state["least"].alias("least"))

    def step(state: Column, i: Column) -> Column:
        entered = moved(state, F.element_at(chars, i), 1)
        left = F.when(i > window, moved(entered, F.element_at(chars, F.greatest(i - window, F.lit(1))), -1)).otherwise(entered)
        return F.struct(left["counts"].alias("counts"), left["sum"].alias("sum"),
                        F.when(i >= window, F.least(left["least"], left["sum"])).otherwise(left["least"]).alias("least"))

    start = F.struct(F.transform(alphabet, lambda _: F.lit(0)).alias("counts"), zero.alias("sum"),
                     F.lit(float("inf")).alias("least"))
    least = F.aggregate(F.sequence(F.lit(1), F.length(word)), start, step)["least"]
    return F.log2(F.lit(float(window))) - least / window


def is_explained(word: Column) -> Column:
    """Whether a candidate is on the allow-list."""
    return word.rlike(ALLOWED) | (word.rlike(NUMBERED) & ~word.rlike(NOT_NUMBERED))


def random_strings(text: Column) -> Column:
    """Candidates that look random and aren't on the allow-list, as spans of kind ``random``."""
    candidates = F.filter(spans(text, CANDIDATE, "random"), lambda s: ~is_explained(s["match"]))

    def least(word: Column) -> Column:
        return F.coalesce(*[F.when(word.rlike(form), F.lit(bits)) for form, bits in BITS.items()])

    return F.filter(candidates, lambda s: window_entropy(s["match"]) >= least(s["match"]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``base`` (known forms) and ``spans`` (with random strings) to documents, both as arrays of ``SPAN``.

    Both are in order of start, then of kind: assign, access, hex, random. A
    random string inside a known form isn't listed again. A null text has no
    spans; columns named ``base`` or ``spans`` are replaced, others and repeated
    rows stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assign = F.filter(spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 1)) >= 6)
    access = F.filter(spans(text, ACCESS, "access"), lambda s: F.length(s["match"]) >= 20)

    def sort(found: Column) -> Column:
        rank = F.create_map(*[F.lit(x) for pair in (("assign", 0), ("access", 1), ("hex", 2), ("random", 3)) for x in pair])
        keyed = F.transform(found, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s.alias("span")))
        return F.transform(F.array_sort(keyed), lambda s: s["span"])

    found = docs.withColumn("base", sort(F.concat(assign, access, spans(text, HEX, "hex"))))
    extra = F.filter(random_strings(text), lambda s: ~F.exists(
        F.col("base"), lambda b: (b["start"] <= s["start"]) & (b["end"] >= s["end"])))
    return found.withColumn("spans", sort(F.concat("base", extra)))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Documents with every secret in ``text`` replaced by ``mask``; overlapping secrets by one mask."""
    found = find_secrets(docs)
    text = F.coalesce(F.col("text"), F.lit(""))

    def step(state: Column, s: Column) -> Column:
        gap = F.when(s["start"] >= state["at"], F.concat(text.substr((state["at"] + 1).cast("int"),
                                                                     (s["start"] - state["at"]).cast("int")), F.lit(mask)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["out"], F.coalesce(gap, F.lit(""))).alias("out"))

    done = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), step)
    masked = F.concat(done["out"], text.substr((done["at"] + 1).cast("int"), F.length(text)))
    return found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))).select(*docs.columns)


def _listed(found: str) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those, and all spans as text."""
    found = find_secrets(read_documents(spark, root).select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
