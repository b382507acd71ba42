"""Documentation indexing and retrieval: scan, label, chunk, identify, embed,
and nearest-chunk search.

Chunking and identities are native Spark expressions. Exact search scores
question blocks against chunk blocks with vectorized NumPy inside
``applyInPandas``: every block pair is one bounded task that emits only its
local top-k, and a final ranking per question merges the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from eventide.functions import hashing, text

# Nine documentation patterns on root-relative paths ('*' stays in one path
# segment, '**' spans zero or more whole segments).
CORPUS_GLOBS = ["README.md", "docs/**/*.md", "contracts/*.json", "config/debezium/*.json",
                "flink/sql/*.sql", "dbt/**/*.sql", "dbt/**/*.yml", "quality/*.yml",
                "airflow/dags/*.py"]

# Source kinds by first matching path prefix; anything else is documentation.
SOURCE_KINDS = [("contracts/", "data-contract"), ("dbt/", "dbt-metadata"),
                ("quality/", "quality-rule"), ("airflow/", "orchestration"),
                ("flink/", "streaming-sql"), ("config/debezium/", "cdc-config")]
DEFAULT_KIND = "documentation"

CHUNK_SIZE = 1800
CHUNK_OVERLAP = 200
DEFAULT_K = 6
MAX_K = 12
EMBED_DIM = 32


def glob_regex(glob: str) -> str:
    """Anchored regex for a path glob with '*' and '**' segments."""
    out = []
    parts = glob.split("/")
    for i, part in enumerate(parts):
        last = i == len(parts) - 1
        if part == "**":
            out.append("(?:[^/]+/)*")
            continue
        piece = "".join("[^/]*" if ch == "*" else ("[.]" if ch == "." else
                        (ch if ch.isalnum() or ch in "_-" else "\\" + ch)) for ch in part)
        out.append(piece + ("" if last else "/"))
    return "^" + "".join(out) + "$"


def matches_any(path: Column, globs: list[str]) -> Column:
    return path.rlike("|".join(f"(?:{glob_regex(g)})" for g in globs))


def scan_corpus(files: DataFrame, globs: list[str] = CORPUS_GLOBS) -> DataFrame:
    """Files matching any pattern, once each, decoded as UTF-8 with each
    ill-formed byte sequence replaced by U+FFFD."""
    return (files.where(matches_any(F.col("path"), globs))
            .select("path", F.expr("make_valid_utf8(cast(content as string))").alias("text")))


def read_corpus(spark, root: str, globs: list[str] = CORPUS_GLOBS) -> DataFrame:
    """A documentation tree on any Hadoop file system -> (path, text) with
    root-relative paths. Empty files are kept (the binary file reader yields
    no row for them, so the file index's own listing supplies them)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    qualified = p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString()
    prefix = qualified.rstrip("/").replace(":///", ":/", 1) + "/"
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    def same_form(c):  # file:///x and file:/x name the same file
        return F.regexp_replace(c, "^([a-zA-Z][a-zA-Z0-9+.-]*):///", "$1:/")

    listed = spark.createDataFrame([(f,) for f in raw.inputFiles()], "path string") \
        .select(same_form(F.col("path")).alias("path"))
    files = (listed.join(raw.select(same_form(F.col("path")).alias("path"), "content"), "path", "left")
             .where(F.col("path").startswith(prefix))
             .select(F.substr("path", F.lit(len(prefix) + 1), F.length("path")).alias("path"),
                     F.coalesce("content", F.lit(b"")).alias("content")))
    return scan_corpus(files, globs)


def source_kind(path: Column, rules=SOURCE_KINDS, default: str = DEFAULT_KIND) -> Column:
    out = None
    for prefix, kind in rules:
        cond = path.startswith(prefix)
        out = F.when(cond, kind) if out is None else out.when(cond, kind)
    return out.otherwise(default)


def classify_sources(df: DataFrame) -> DataFrame:
    return df.select("path", source_kind(F.col("path")).alias("kind"))


def _chunk_spans_sql(size: int, overlap: int) -> str:
    """SQL folding over a bounded sequence: three phases per chunk (find the
    last newline, settle the end, cut and advance).

    It reads a text from ``_blocks``, its consecutive pieces of ``size`` code
    points, and ``_n``, its length. A window lies in two neighbouring blocks, so
    the time of a step doesn't depend on the length of the text.
    """
    half = size // 2
    step = max(half - overlap, 1)

    def window(skip: int, length: str) -> str:
        return (f"substring(concat(coalesce(get(_blocks, acc.start div {size}), ''), "
                f"coalesce(get(_blocks, acc.start div {size} + 1), '')), "
                f"acc.start % {size} + {skip + 1}, {length})")

    piece = text.strip_sql(window(0, "acc.stop - acc.start"))
    return f"""aggregate(
      sequence(1, (_n div {step} + 2) * 3),
      named_struct('start', 0, 'hit', 0, 'stop', 0, 'phase', 0, 'done', _n = 0,
                   'chunks', cast(array() as array<string>)),
      (acc, i) -> CASE
        WHEN acc.done THEN acc
        WHEN acc.phase = 0 THEN named_struct(
          'start', acc.start,
          'hit', CASE WHEN acc.start + {size} < _n
                      THEN instr(reverse({window(half, str(size - half))}), '\\n')
                      ELSE 0 END,
          'stop', least(acc.start + {size}, _n), 'phase', 1, 'done', false,
          'chunks', acc.chunks)
        WHEN acc.phase = 1 THEN named_struct(
          'start', acc.start, 'hit', acc.hit,
          'stop', CASE WHEN acc.hit > 0 AND acc.stop - acc.hit > acc.start
                       THEN acc.stop - acc.hit ELSE acc.stop END,
          'phase', 2, 'done', false, 'chunks', acc.chunks)
        ELSE named_struct(
          'start', greatest(acc.stop - {overlap}, acc.start + 1), 'hit', 0, 'stop', acc.stop,
          'phase', 0, 'done', acc.stop >= _n,
          'chunks', CASE WHEN length({piece}) > 0
                         THEN concat(acc.chunks, array({piece})) ELSE acc.chunks END)
      END,
      acc -> acc.chunks)"""


def _blocks(docs: DataFrame, size: int, text_col: str) -> DataFrame:
    """Stripped texts as blocks of ``size`` code points, and their lengths."""
    stripped = docs.withColumn("_t", text.strip(F.col(text_col)))
    cut = F.regexp_extract_all("_t", F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return stripped.withColumn("_blocks", cut).withColumn("_n", F.length("_t"))


def chunk(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
          text_col: str = "text") -> DataFrame:
    """(path, text) -> (path, chunk_index, content).

    The stripped text is cut into pieces of at most ``size`` code points,
    preferring to end just before the last newline in the second half of the
    window; consecutive pieces overlap by ``overlap``. Empty pieces take no
    index.
    """
    spans = F.expr(_chunk_spans_sql(size, overlap))
    return (_blocks(docs, size, text_col)
            .select("path", F.posexplode(spans).alias("chunk_index", "content"))
            .select("path", F.col("chunk_index").cast("int"), "content"))


def chunk_counts(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                 text_col: str = "text") -> DataFrame:
    """One row: files scanned and chunks they yield, in a single pass."""
    n = F.size(F.expr(_chunk_spans_sql(size, overlap)))
    return _blocks(docs, size, text_col).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("chunks"))


def identify_chunks(chunks: DataFrame) -> DataFrame:
    """Adds content_hash (SHA-256) and id (UUIDv5 of path:index:hash)."""
    h = hashing.sha256_hex(F.col("content"))
    name = F.concat_ws(":", F.col("path"), F.col("chunk_index").cast("string"), h)
    return chunks.withColumn("content_hash", h).withColumn("id", hashing.uuid5(name))


def hashed_token_vector(df: DataFrame, col: str, out: str, dim: int = EMBED_DIM) -> DataFrame:
    """Offline embedding: lower-cased word tokens hashed into ``dim`` term
    counts, scaled to unit length (all zero for a text without tokens)."""
    from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
    from pyspark.ml.functions import vector_to_array

    tokens = RegexTokenizer(inputCol=col, outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+",
                            toLowercase=True).transform(df)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim).transform(tokens)
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(tf)
    return (unit.withColumn(out, vector_to_array("_unit", "float32"))
            .drop("_tokens", "_tf", "_unit"))


def embed(df: DataFrame, col: str, model=None, dim: int = EMBED_DIM,
          out: str = "vector") -> DataFrame:
    """Adds an embedding of ``col``.

    ``model`` is a callable taking a pandas Series of texts and returning one
    vector per text; it runs in an iterator pandas UDF over Arrow batches so
    that it is loaded once per task. Without a model the native hashed-token
    vector is used.
    """
    if model is None:
        return hashed_token_vector(df, col, out, dim)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.asarray(v, dtype=np.float32) for v in model(texts)])

    return df.withColumn(out, _embed(F.col(col)))


def _norm(c: Column) -> Column:
    return F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def usable_vectors(df: DataFrame, col: str) -> DataFrame:
    """Rows whose vector is present and not all zero."""
    return df.where(F.col(col).isNotNull() & (_norm(F.col(col)) > 0))


_LOCAL_SCHEMA = "question_id long, chunk_id string, distance double, k int"


def _local_topk_fn():
    """The per-block scorer, built as a closure so that it ships to Python
    workers by value and needs nothing but NumPy and pandas there."""
    import numpy as np
    import pandas as pd

    def local_topk(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"question_id": pd.Series([], dtype="int64"),
                                 "chunk_id": pd.Series([], dtype="object"),
                                 "distance": pd.Series([], dtype="float64"),
                                 "k": pd.Series([], dtype="int32")})
        qm = np.vstack([np.asarray(v, dtype=np.float64) for v in q["embedding"]])
        cm = np.vstack([np.asarray(v, dtype=np.float64) for v in c["vector"]])
        qm /= np.linalg.norm(qm, axis=1, keepdims=True)
        cm /= np.linalg.norm(cm, axis=1, keepdims=True)
        ids = c["id"].to_numpy().astype(str)
        id_rank = np.empty(len(ids), dtype=np.int64)
        id_rank[np.argsort(ids, kind="stable")] = np.arange(len(ids))
        qids = q["question_id"].to_numpy()
        ks = q["k"].to_numpy()
        out_q, out_c, out_d, out_k = [], [], [], []
        for lo in range(0, len(qm), 256):
            dist = 1.0 - qm[lo:lo + 256] @ cm.T
            key = np.round(dist, 12)
            for j in range(dist.shape[0]):
                k = int(ks[lo + j])
                kk = min(k, len(ids))
                row = key[j]
                if kk < len(ids):
                    cut = row[np.argpartition(row, kk - 1)[:kk]].max()
                    cand = np.nonzero(row <= cut)[0]
                else:
                    cand = np.arange(len(ids))
                best = cand[np.lexsort((id_rank[cand], row[cand]))][:kk]
                out_q.extend([int(qids[lo + j])] * len(best))
                out_c.extend(ids[best].tolist())
                out_d.extend(dist[j, best].tolist())
                out_k.extend([k] * len(best))
        return pd.DataFrame({"question_id": np.asarray(out_q, dtype=np.int64),
                             "chunk_id": pd.Series(out_c, dtype="object"),
                             "distance": np.asarray(out_d, dtype=np.float64),
                             "k": np.asarray(out_k, dtype=np.int32)})

    return local_topk


def _score_blocks(q_rep: DataFrame, c_rep: DataFrame, keys: list[str]) -> DataFrame:
    """Local top-k of every (question block, chunk block) group, merged into
    a ranking per question: (question_id, rank, chunk_id, distance, k)."""
    local = (q_rep.groupBy(*keys).cogroup(c_rep.groupBy(*keys))
             .applyInPandas(_local_topk_fn(), _LOCAL_SCHEMA))
    # the same chunk can reach a question through two blocks only as a copy
    local = local.dropDuplicates(["question_id", "chunk_id"])
    w = Window.partitionBy("question_id").orderBy(F.round("distance", 12), "chunk_id")
    return (local.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.col("k"))
            .select("question_id", F.col("rank").cast("int"), "chunk_id", "distance", "k"))


def nearest_chunks(questions: DataFrame, chunks: DataFrame, question_block: int = 2048,
                   chunk_block: int = 65536) -> DataFrame:
    """Exact cosine top-k: ``questions(question_id, embedding, k)`` against
    ``chunks(id, vector)`` -> (question_id, rank, chunk_id, distance).

    Zero and missing vectors never match. Ties on distance go to the smaller
    chunk id. Block counts follow the row counts, so every task holds at most
    ``question_block`` questions and about ``chunk_block`` chunks, and emits
    only its local top-k.
    """
    q = usable_vectors(questions.select("question_id", "embedding", "k"), "embedding")
    c = usable_vectors(chunks.select("id", "vector"), "vector")
    qb = max(1, math.ceil(q.count() / question_block))
    cb = max(1, math.ceil(c.count() / chunk_block))
    q_rep = (q.withColumn("qb", F.pmod(F.xxhash64("question_id"), F.lit(qb)))
             .withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(cb - 1)))))
    c_rep = (c.withColumn("cb", F.pmod(F.xxhash64("id"), F.lit(cb)))
             .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))))
    return _score_blocks(q_rep, c_rep, ["qb", "cb"]).drop("k")


@dataclass
class Lists:
    """k-means centres that split a collection into lists, how many chunks each
    list holds, and how many lists a question probes. All of it is bounded by
    the number of lists."""

    centers: np.ndarray
    sizes: np.ndarray
    probes: int


def _nearest_lists_fn(centers, col: str, sizes=None, probes: int = 1):
    """Adds ``lists``, those with the nearest centres by cosine, nearest first:
    ``probes`` of them, and more where these hold fewer than ``k`` chunks."""
    import numpy as np

    def nearest(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            m = np.vstack([np.asarray(v, dtype=np.float64) for v in pdf[col]])
            near = m @ centers.T if len(centers) else np.zeros((len(m), 0))
            order = np.argsort(-near, axis=1, kind="stable")
            count = np.full(len(m), probes)
            if sizes is not None:
                held = np.cumsum(sizes[order], axis=1)
                count = np.maximum(count, 1 + (held < pdf["k"].to_numpy()[:, None]).sum(axis=1))
            yield pdf.assign(lists=[row[:n].astype(np.int32).tolist() for row, n in zip(order, count)])

    return nearest


def _file_chunks(chunks: DataFrame, centers) -> DataFrame:
    """Usable chunks with the one ``list`` that each belongs to."""
    return (usable_vectors(chunks.select("id", "vector"), "vector")
            .mapInPandas(_nearest_lists_fn(centers, "vector"), "id string, vector array<float>, lists array<int>")
            .select("id", "vector", F.col("lists")[0].alias("list")))


def fit_lists(questions: DataFrame, chunks: DataFrame, lists: int | None = None, probes: int | None = None,
              recall: float = 0.95, sample_questions: int = 512, seed: int = 17) -> Lists:
    """Splits a collection into lists, by default the square root of its size
    and at most 1024, and finds how many of them a question has to probe.

    The centres are fitted on at most 256 chunks per list. Without ``probes``,
    at most ``sample_questions`` questions are searched exactly, and as many
    lists are probed as hold the share ``recall`` of what they find.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    q = usable_vectors(questions.select("question_id", "embedding", "k"), "embedding")
    c = usable_vectors(chunks.select("id", "vector"), "vector")
    count = c.count()
    if not count:
        return Lists(np.zeros((0, 1)), np.zeros(0, np.int64), 0)
    lists = lists or min(1024, math.isqrt(count))
    features = c.orderBy(F.xxhash64("id")).limit(256 * lists).select(
        array_to_vector(F.col("vector").cast("array<double>")).alias("features"))
    if lists > 1:
        model = KMeans(k=lists, distanceMeasure="cosine", seed=seed, maxIter=10).fit(features)
        centers = np.array(model.clusterCenters())
    else:
        centers = np.array([r.features.toArray() for r in features.limit(1).collect()])
    centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-300)
    filed = _file_chunks(chunks, centers).select(F.col("id").alias("chunk_id"), "list")
    sizes = np.zeros(len(centers), np.int64)
    for row in filed.groupBy("list").count().collect():
        sizes[row.list] = row["count"]
    if probes is None:
        sample = q.orderBy(F.xxhash64("question_id")).limit(sample_questions)
        order = sample.mapInPandas(_nearest_lists_fn(centers, "embedding", probes=len(centers)),
                                   "question_id long, embedding array<float>, k int, lists array<int>")
        found = nearest_chunks(sample, chunks).join(filed, "chunk_id").join(order, "question_id")
        needed = np.zeros(len(centers) + 1)
        for row in found.groupBy(F.array_position("lists", F.col("list")).alias("probe")).count().collect():
            needed[row.probe] = row["count"]
        probes = max(1, int(np.searchsorted(np.cumsum(needed), recall * needed.sum())))
    return Lists(centers, sizes, min(probes, len(centers)))


def approximate_nearest_chunks(questions: DataFrame, chunks: DataFrame, index: Lists | None = None,
                               question_block: int = 2048, chunk_block: int = 65536, **fit) -> DataFrame:
    """Cosine top-k over the lists nearest to each question: the result of
    ``nearest_chunks``, but for some neighbours filed elsewhere.

    ``index`` comes from ``fit_lists`` and can serve many searches of the same
    chunks; without it one is fitted, with ``fit`` as its settings. Distances are
    exact, and every question gets k chunks if the collection has them.
    """
    index = index or fit_lists(questions, chunks, **fit)
    q = usable_vectors(questions.select("question_id", "embedding", "k"), "embedding")
    probed = q.mapInPandas(_nearest_lists_fn(index.centers, "embedding", index.sizes, index.probes),
                           "question_id long, embedding array<float>, k int, lists array<int>")
    # large lists are cut, so that every task holds a bounded block of chunks
    parts = F.lit(np.maximum(1, -(-index.sizes // chunk_block)).tolist()).cast("array<int>")
    of_list = F.get(parts, F.col("list"))
    turns = max(1, math.ceil(q.count() / question_block))
    q_rep = (probed.select("question_id", "embedding", "k", F.explode("lists").alias("list"))
             .withColumn("sub", F.explode(F.sequence(F.lit(0), of_list - 1)))
             .withColumn("qb", F.pmod(F.xxhash64("question_id"), F.lit(turns)).cast("int")))
    c_rep = (_file_chunks(chunks, index.centers)
             .withColumn("sub", F.pmod(F.xxhash64("id"), of_list).cast("int"))
             .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))))
    return _score_blocks(q_rep, c_rep, ["list", "sub", "qb"]).drop("k")


def recall_report(questions: DataFrame, chunks: DataFrame, **approx_options) -> DataFrame:
    """Per k: questions, approximate hits and the share of them that the
    exact search also returns."""
    exact = nearest_chunks(questions, chunks).select("question_id", "chunk_id",
                                                     F.lit(True).alias("exact"))
    approx = approximate_nearest_chunks(questions, chunks, **approx_options)
    ks = questions.select("question_id", "k")
    return (approx.join(exact, ["question_id", "chunk_id"], "left").join(ks, "question_id")
            .groupBy("k")
            .agg(F.count_distinct("question_id").alias("questions"),
                 F.count(F.lit(1)).alias("hits"),
                 (F.count_if(F.col("exact").isNotNull()) / F.count(F.lit(1))).alias("recall")))


def retrieve(questions: DataFrame, index: DataFrame) -> DataFrame:
    """Top-k hits with the chunk's path, kind and content."""
    hits = nearest_chunks(questions, index)
    text_cols = index.select(F.col("id").alias("chunk_id"), "path", "kind", "content")
    return (hits.join(text_cols, "chunk_id")
            .select("question_id", "rank", "chunk_id", "path", "kind", "content", "distance"))


def build_prompts(questions: DataFrame, hits: DataFrame, instruction: str) -> DataFrame:
    """Context from a question's hits in rank order, wrapped with the question
    into a planning prompt. Questions without hits get an empty context."""
    block = F.struct("rank", F.format_string("SOURCE %s (%s):\n%s", "path", "kind", "content")
                     .alias("text"))
    ctx = (hits.groupBy("question_id")
           .agg(F.array_sort(F.collect_list(block)).alias("blocks"))
           .select("question_id", F.array_join(F.transform("blocks", lambda b: b["text"]), "\n\n")
                   .alias("context")))
    joined = (questions.select("question_id", "question").join(ctx, "question_id", "left")
              .withColumn("context", F.coalesce("context", F.lit(""))))
    prompt = F.concat(F.lit(instruction + "\n\nCONTEXT:\n"), F.col("context"),
                      F.lit("\n\nQUESTION:\n"), F.col("question"))
    return joined.select("question_id", "context", prompt.alias("prompt"))
