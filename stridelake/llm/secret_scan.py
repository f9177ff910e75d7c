"""Secret scan: rule patterns, and Markov models of random and ordinary strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.llm.sampling import smallest_hashes
from stridelake.session import new_run_folder

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# Strings that the models judge: long runs of the characters that keys are made of.
SHORTEST = 12
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}"
LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABETS = (LOWER + LOWER.upper() + DIGITS, LOWER + LOWER.upper() + DIGITS + "+/", LOWER + DIGITS, LOWER.upper() + DIGITS,
             DIGITS + "ABCDEF")

PRINTABLE = 95  # characters from space to tilde; a transition is a pair of them
BLOCK = 256  # matches gathered at a time
SPANS = "array<struct<start:int,end:int,hit:string,value:string>>"


def _located(text: Column, pattern: str, group: int) -> Column:
    """Start, end, whole hit and ``group`` of every match, in code points.

    The pieces between matches and the matches themselves alternate, so running
    sums of their lengths are the positions. They are gathered in blocks, as adding
    to an array copies it.
    """
    found = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    parts = F.arrays_zip(F.split(text, pattern, -1), found(0), found(group)).cast("array<struct<gap:string,hit:string,value:string>>")

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("hit"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(seen["spans"], span).alias("spans"))

    def add_block(seen: Column, block: Column) -> Column:
        first = F.struct(seen["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(block, first, add, lambda own: F.struct(
            own["at"].alias("at"), F.array_append(seen["blocks"], own["spans"]).alias("blocks")))

    def walk(matches: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(matches) / BLOCK).cast("int")),
                             lambda i: F.slice(matches, i * BLOCK + 1, BLOCK))
        first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        return F.flatten(F.aggregate(blocks, first, add_block)["blocks"])

    # As the argument of a function, the matches are found once per text, not once per block.
    return F.get(F.transform(F.array(F.filter(parts, lambda p: p["hit"].isNotNull())), walk), F.lit(0))


def find_matches(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rule matches and candidate strings of every text: ``id, assign, access, hex, candidates``.

    An assignment counts when its value has 12 characters or more, an access key
    with 18 and a hexadecimal run with 16.
    """
    patterns = {"assign": (ASSIGN, 2), "access": (ACCESS, 0), "hex": (HEX, 0), "candidates": (CANDIDATE, 0)}
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("body"))
    spans = texts.select("id", *(_located(F.col("body"), p, group).alias(kind) for kind, (p, group) in patterns.items()))
    return spans.withColumn("assign", F.filter("assign", lambda s: F.length(s["value"]) >= 12))


def _pairs(text: Column) -> Column:
    """Indexes of the character pairs of an ASCII string in a transition table."""
    code = lambda i: F.ascii(F.substring(text, i, F.lit(1))) - 32
    return F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: code(i) * PRINTABLE + code(i + 1))


def train_markov(samples: DataFrame, smoothing: float = 20.0) -> DataFrame:
    """One row, ``ratios``: log P(next | char) of random minus ordinary strings, per character pair.

    ``samples`` has ``value`` and ``is_random``. Strings that are null, shorter than
    two characters or not printable ASCII teach nothing. Without samples every ratio is 0.
    A rare pair leans on how common its second character is, with the weight of
    ``smoothing`` occurrences.
    """
    spark = samples.sparkSession
    counts = (
        samples.where(F.col("value").rlike(r"^[\x20-\x7E]{2,}$"))
        .select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
        .groupBy("pair")
        .agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
    )
    table = (
        spark.range(PRINTABLE * PRINTABLE).select(F.col("id").cast("int").alias("cell"))
        .join(counts, F.col("cell") == F.col("pair"), "left").na.fill(0, ["random", "ordinary"])
    )
    # One cell per pair of printable characters, whatever the size of the corpus.
    before, after = (F.col("cell") / PRINTABLE).cast("int"), F.col("cell") % PRINTABLE

    def log_share(kind: str) -> Column:
        total = lambda *by: F.sum(kind).over(Window.partitionBy(*by))
        next_share = (total(after) + 1) / (total(F.lit(0)) + PRINTABLE)
        return F.log((F.col(kind) + smoothing * next_share) / (total(before) + smoothing))

    ratios = table.select("cell", (log_share("random") - log_share("ordinary")).alias("ratio"))
    return ratios.agg(F.transform(
        F.sort_array(F.collect_list(F.struct("cell", "ratio"))), lambda x: x["ratio"]).alias("ratios"))


def random_keys(spark: SparkSession, each: int = 500, length: int = 40) -> DataFrame:
    """``each`` random strings of every alphabet that keys are written in, the same in every run."""
    letter = lambda i: F.substring("letters", (F.pmod(F.xxhash64("id", "letters", i), F.length("letters")) + 1).cast("int"), F.lit(1))
    rows = spark.range(each).select("id", F.explode(F.array(*map(F.lit, ALPHABETS))).alias("letters"))
    return rows.select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(length)), letter), "").alias("value"))


def _names(words: Column) -> Column:
    """Slugs, identifiers and paths, each made of four words that follow one another."""
    def name(four: Column) -> Column:
        folder, number = F.array_join(F.slice(four, 1, 2), "/"), F.pmod(F.xxhash64(four), F.lit(3000))
        kinds = (F.lower(F.array_join(four, "-")), F.lower(F.array_join(four, "_")), F.upper(F.array_join(four, "_")),
                 F.array_join(F.transform(four, F.initcap), ""), F.array_join(four, "/"),
                 F.concat_ws("/", folder, number, F.array_join(F.slice(four, 3, 2), "-")))
        return F.get(F.array(*kinds), F.pmod(F.xxhash64(four, F.lit(1)), F.lit(len(kinds))).cast("int"))

    def names(words: Column) -> Column:
        fours = F.transform(F.sequence(F.lit(1), F.size(words) - 3, F.lit(4)), lambda i: F.slice(words, i, 4))
        return F.when(F.size(words) >= 4, F.transform(fours, name))

    # As the argument of a function, the words are found once per text, not once per name.
    return F.get(F.transform(F.array(words), names), F.lit(0))


def training_samples(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_documents: int = 2000) -> DataFrame:
    """Labelled strings, ``value, is_random, held_out``: keys against the words of this corpus.

    Random strings are ``random_keys``: what the rules match is mostly hexadecimal and
    says little about other keys. Ordinary ones are the words of 6 to 19 characters in
    ``sample_documents`` documents, those with the smallest hashes, without what the
    rules match; names made of these words, as code and addresses have them; and rulers.
    Every fourth key and name is held out. Names take only words too short to be
    candidates, so that keys in the texts do not pass for ordinary when the threshold is set.
    """
    sample = smallest_hashes(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body")), ["id", "body"], sample_documents)
    prose = F.regexp_replace("body", f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    words = sample.select(F.filter(F.regexp_extract_all(prose, F.lit(r"[A-Za-z0-9+/_=-]{2,}"), F.lit(0)),
                                   lambda w: F.length(w) < 20).alias("words"))
    rulers = F.transform(F.array(*map(F.lit, "=-_/+")), lambda c: F.repeat(c, F.lit(200)))
    ordinary = (words.select(F.explode(F.filter("words", lambda w: F.length(w) >= 6)).alias("value"))
                .unionByName(docs.sparkSession.range(1).select(F.explode(rulers).alias("value"))))
    names = words.select(F.explode(_names(F.filter("words", lambda w: F.length(w) < SHORTEST))).alias("value"))
    tested = (random_keys(docs.sparkSession).withColumn("is_random", F.lit(True)).unionByName(names.withColumn("is_random", F.lit(False)))
              .withColumn("held_out", F.pmod(F.xxhash64("value"), F.lit(4)) == 0))
    return tested.unionByName(ordinary.select("value", F.lit(False).alias("is_random"), F.lit(False).alias("held_out")))


def _score(text: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio per transition."""
    return F.aggregate(_pairs(text), F.lit(0.0), lambda total, p: total + F.get(ratios, p)) / (F.length(text) - 1)


def fit_threshold(held_out: DataFrame, model: DataFrame) -> DataFrame:
    """One row, ``threshold``: the score that parts held-out keys from ordinary strings.

    All are cut to ``SHORTEST`` characters, where they are hardest to tell apart. The
    threshold lies midway between the score that one ordinary string in 1,000 passes and
    the one that one key in 100 misses, or at the former if the two overlap.
    """
    scored = (held_out.where(F.col("value").rlike(rf"^[\x20-\x7E]{{{SHORTEST},}}$"))
              .select("is_random", F.substring("value", 1, SHORTEST).alias("value"), model.scalar().alias("ratios"))
              .select("is_random", _score(F.col("value"), F.col("ratios")).alias("score")))
    share = lambda random, at: F.percentile_approx(F.when(F.col("is_random") == random, F.col("score")), at, 100_000)
    ends = scored.agg(share(False, 0.999).alias("ordinary"), share(True, 0.01).alias("random"))
    return ends.select(F.coalesce(F.greatest("ordinary", (F.col("ordinary") + F.col("random")) / 2), "random").alias("threshold"))


def scan_secrets(matches: DataFrame, model: DataFrame, threshold: DataFrame) -> DataFrame:
    """``id, rule_spans, spans``: arrays of ``start, kind, end`` in order of start, then kind.

    ``spans`` adds the candidate strings whose mean log-likelihood ratio per
    transition passes ``threshold``, unless a rule match covers them whole. ``kind`` is
    an index into ``KINDS``.
    """
    listed = lambda spans, kind: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))
    rules = F.array_sort(F.concat(*(listed(F.col(k), i) for i, k in enumerate(KINDS[:3]))))
    covered = lambda s: F.exists("rule_spans", lambda r: (r["start"] <= s["start"]) & (s["end"] <= r["end"]))
    added = F.filter("candidates", lambda s: (_score(s["hit"], F.col("ratios")) > F.col("threshold")) & ~covered(s))
    return (matches.select("id", "candidates", rules.alias("rule_spans"), model.scalar().alias("ratios"), threshold.scalar().alias("threshold"))
            .select("id", "rule_spans", F.array_sort(F.concat("rule_spans", listed(added, 3))).alias("spans")))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of secrets in every text, as ``scan_secrets`` gives them.

    The models learn from made keys and this corpus (``training_samples``). Samples are
    written to the shared folder once, as both training and the threshold read them. A
    null text counts as empty and has no spans; repeated rows each get their own result;
    an empty table gives no rows. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    path = new_run_folder(spark, "secret-scan")
    training_samples(docs, id_column, text_column).write.parquet(path)
    samples = spark.read.parquet(path)
    model = train_markov(samples.where(~F.col("held_out")))
    return scan_secrets(find_matches(docs, id_column, text_column), model, fit_threshold(samples.where("held_out"), model))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    def add(seen: Column, s: Column) -> Column:
        start = F.greatest(seen["at"], s["start"])
        kept = F.substring(text, seen["at"] + 1, start - seen["at"])
        mark_here = F.when(s["start"] >= seen["at"], F.lit(mark)).otherwise(F.lit(""))
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.concat(seen["done"], kept, mark_here).alias("done"))

    walked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), add)
    rest = F.substring(text, walked["at"] + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(walked["done"], rest)).otherwise(text)
