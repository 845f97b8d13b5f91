"""Extract the main text of web pages using per-host wrapper induction.

A host's most common page structure is its *seed*. Each page is aligned to the seed with simple tree matching, which
assigns every text block to a *slot*. Per-host counts then identify the constant slots and texts, which form the
template, and measure the variable text in the other slots. The article is the subtree where that variable text is
concentrated. Menus, ads and comments can also vary, so elements whose markup indicates boilerplate are excluded as
well. Pages are aligned independently and only counts are aggregated, so this scales to hosts of any size.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from porchlight.llm.page_tree import (
    PROSE_TAGS,
    Block,
    Node,
    Skeleton,
    parse_html,
    slots,
)
from porchlight.llm.staging import stored, join_lookup
from porchlight.llm.texts import iter_chunks, null_to_empty
from porchlight.operators.keyed import first_per_key

# A text is recurring if it appears in the same slot on this fraction of a host's pages, and on at least two.
RECURRING_SLOT_RATIO = 0.01
# Template threshold: the fraction of a slot's pages with only recurring texts, or of all pages containing a text.
CONSTANT_TEXT_RATIO = 0.9
# With fewer pages, matching text inside an article may be coincidental and is not treated as template.
MIN_SUPPORT_PAGES = 5
# The article root is the innermost element holding this fraction of its parent's variable text.
ARTICLE_WEIGHT_RATIO = 0.6
# Minimum shingle overlap for near-duplicates with the same headline, and the stricter one for any headline.
NEAR_DUPLICATE_THRESHOLD = 0.5
RETITLED_DUPLICATE_THRESHOLD = 0.9

_OUTLINE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "article": pa.int64(),
        "headline": pa.int64(),
        "headed": pa.bool_(),
        "sketches": pa.list_(pa.list_(pa.int64())),
        "skeleton": pa.string(),
        "nodes": pa.list_(pa.int32()),
        "texts": pa.list_(pa.int64()),
        "chars": pa.list_(pa.int32()),
    }
)
_ALIGNMENT_CACHE_SIZE = 1024
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Wrapper(NamedTuple):
    """A host's extraction wrapper. ``weights`` maps each slot to its mean variable-text length, or 0 for template slots.

    ``constant_texts`` holds the texts that appear on nearly all pages or recur in a template slot.
    """

    seed: Skeleton | None = None
    pages: int = 0
    weights: dict[int, float] = {}
    constant_texts: frozenset[tuple[int, int]] = frozenset()

    @classmethod
    def from_json(cls, wrapper_json: str | None) -> "Wrapper":
        """Deserialize a wrapper produced by ``induce_wrappers``, or return an empty wrapper for ``None``."""
        if wrapper_json is None:
            return cls()
        fields = json.loads(wrapper_json)
        weights = {slot["slot"]: slot["weight"] for slot in fields["slots"]}
        constant_texts = frozenset(
            (slot["slot"], text)
            for slot in fields["slots"]
            for text in slot["constant_texts"]
        )
        return cls(json.loads(fields["seed"]), fields["pages"], weights, constant_texts)


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for every row, inducing wrappers from ``pages`` if none are given.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. Null HTML and pages without an article yield empty text. A page with no host, or the only page of its
    host, is extracted using only its own markup and text. Duplicate rows are preserved, and ids may be null.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    rows = join_lookup(_with_hosts(pages), wrappers, ["host"]).select(
        "page_id", "url", "html", "wrapper"
    )
    return rows.mapInArrow(
        _extract_article_batches,
        pages.select("page_id", "url").schema.toNullable().add("text", "string"),
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return a materialized row per ``host``, with its ``wrapper`` as JSON and its row count as ``copies``.

    Duplicate and near-duplicate articles are counted once so that they are not mistaken for template text.
    """
    outlines = stored(
        _with_hosts(pages)
        .select("host", "html")
        .mapInArrow(_build_outlines, from_arrow_schema(_OUTLINE_SCHEMA))
    )
    with_host = outlines.where(F.col("host") != "")
    articles = stored(
        first_per_key(
            with_host, ["host", "article"], ["skeleton", "texts"], 1, "place"
        ).drop("place")
    )
    deduplicated = articles.join(
        stored(_find_near_duplicates(articles)), ["host", "article"], "left_anti"
    )
    skeleton_counts = deduplicated.groupBy("host", "skeleton").count()
    most_common = F.max(F.struct("count", F.length("skeleton"), "skeleton"))["skeleton"]
    seeds = stored(
        skeleton_counts.groupBy("host").agg(
            most_common.alias("seed"), F.sum("count").alias("copies")
        )
    )
    blocks = stored(_align_blocks(join_lookup(deduplicated, seeds, ["host"])))
    slot_stats = (
        _compute_slot_statistics(blocks)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    )
    wrapper_json = F.to_json(F.struct("seed", F.col("copies").alias("pages"), "slots"))
    wrappers = seeds.join(slot_stats, "host").select(
        "host", wrapper_json.alias("wrapper")
    )
    return stored(
        outlines.groupBy("host")
        .agg(F.count("*").alias("copies"))
        .join(wrappers, "host", "left")
    )


def extract_main_text(
    root: Node, blocks: list[Block], page_slots: list[int], wrapper: Wrapper
) -> str:
    """Return the article text of a parsed page, given each node's slot in the host's wrapper."""
    nodes = list(root.walk())
    slot_by_node = dict(zip(nodes, page_slots))
    boilerplate = _find_boilerplate_nodes(nodes, blocks)
    has_min_support = wrapper.pages >= MIN_SUPPORT_PAGES

    def is_template(block: Block) -> bool:
        slot = slot_by_node[block.node]
        if (slot, _hash_text(block.text)) not in wrapper.constant_texts:
            return False
        return has_min_support or (
            wrapper.weights[slot] == 0 and not block.node.in_article
        )

    content = [
        block
        for block in blocks
        if block.node not in boilerplate and not is_template(block)
    ]
    weights = Counter()
    for block in content:
        weights[block.node] += block.plain_chars
    weights = Counter(
        {
            node: wrapper.weights.get(slot_by_node[node]) or char_count
            for node, char_count in weights.items()
        }
    )
    for node in reversed(nodes[1:]):
        weights[node.parent] += weights[node]
    article_nodes = set(_find_article_root(root, weights).walk())
    indices = [i for i, block in enumerate(content) if block.node in article_nodes]
    if indices and not any(node.tag == "h1" for node in article_nodes):
        indices[:0] = [i for i in range(indices[0]) if content[i].node.tag == "h1"][-1:]
    return "\n".join(content[i].text for i in indices)


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = F.lower(
        F.regexp_extract(
            null_to_empty("url"),
            r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)",
            1,
        )
    )
    return pages.select(
        "page_id", "url", null_to_empty("html").alias("html"), host.alias("host")
    )


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _find_boilerplate_nodes(nodes: list[Node], blocks: list[Block]) -> set[Node]:
    """Return nodes flagged as boilerplate, their descendants, and non-prose nodes with high link density."""
    flagged, link_scores = set(), Counter()
    for node in nodes:
        if node.furniture or node.suspect or node.parent in flagged:
            flagged.add(node)
    for node, text, plain_chars in blocks:
        if node.tag == "li" or node.tag not in PROSE_TAGS:
            link_scores[node] += len(text) - 3 * plain_chars
    return flagged | {node for node, score in link_scores.items() if score > 0}


def _find_article_root(root: Node, weights: Counter) -> Node:
    """Descend toward the most variable text, but never into one of several similar siblings or past an ``article``."""
    articles = [node for node in root.walk() if node.tag == "article"]
    if (
        top_article := max(articles, key=weights.__getitem__, default=None)
    ) and 5 * weights[top_article] > weights[root]:
        return top_article
    while root.children:
        child = max(root.children, key=weights.__getitem__)
        is_generic_container = child.label in ("div", "tr", "td") and child.children
        is_prose_or_list = child.tag in PROSE_TAGS or child.tag in ("ul", "ol", "dl")
        has_similar_siblings = (
            sum(weights[sibling] > 0 for sibling in root.by_label[child.label]) > 1
            and not is_generic_container
        )
        has_paragraphs = any(weights[sibling] for sibling in root.by_label.get("p", ()))
        if (
            is_prose_or_list
            or has_similar_siblings
            or has_paragraphs
            or weights[child] <= ARTICLE_WEIGHT_RATIO * weights[root]
        ):
            break
        root = child
    return root


def _build_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a text-free outline of each page: its skeleton, and the node, hash and size of each distinct content block."""
    for chunk in iter_chunks(batches, "html"):
        rows = []
        for host, html in zip(chunk["host"].to_pylist(), chunk["html"].to_pylist()):
            root, blocks = parse_html(html)
            index_by_node = {node: i for i, node in enumerate(root.walk())}
            boilerplate, sizes = (
                _find_boilerplate_nodes(list(index_by_node), blocks),
                Counter(),
            )
            content = [block for block in blocks if block.node not in boilerplate]
            for node, text, plain_chars in content:
                sizes[index_by_node[node], _hash_text(text)] += max(plain_chars, 1)
            sizes = dict(sorted(sizes.items()))
            rows.append(
                {
                    "host": host,
                    **_compute_article_signature(content),
                    "skeleton": json.dumps(root.skeleton()),
                    "nodes": [node for node, _ in sizes],
                    "texts": [text for _, text in sizes],
                    "chars": list(sizes.values()),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _OUTLINE_SCHEMA)


def _compute_article_signature(blocks: list[Block]) -> dict:
    """Compute a signature from the longest headline, prose and overall text, so duplicates match even if dates differ.

    ``article`` is the hash of all three, and ``sketches`` holds shingle sketches of the last two. ``headed`` is true
    if the markup associates the prose with the headline, which rules out long fine print.
    """
    lines_by_node = defaultdict(list)
    for block in blocks:
        lines_by_node[block.node].append(block.text)
    texts = sorted(
        ((node, "\n".join(lines)) for node, lines in lines_by_node.items()),
        key=lambda item: -len(item[1]),
    )
    (headline_node, headline), (prose_node, prose), (_, longest_text) = (
        next((item for item in texts if not tags or item[0].tag in tags), (None, ""))
        for tags in ({"h1"}, PROSE_TAGS, None)
    )
    return {
        "article": _hash_text("\n".join((headline, prose, longest_text))),
        "headline": _hash_text(headline),
        "headed": bool(
            headline_node
            and (prose_node.in_article or prose_node.parent is headline_node.parent)
        ),
        "sketches": [
            _bottom_k_sketch(text)
            for text in dict.fromkeys((prose, longest_text))
            if text
        ],
    }


def _bottom_k_sketch(text: str) -> np.ndarray:
    """Return a text's smallest shingle hashes, a uniform sample that is consistent across similar texts."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.encode().split()), np.uint64)
    shingles = word_hashes
    for offset in range(1, min(_SHINGLE_WORDS, len(word_hashes))):
        shingles = shingles[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    return np.unique(shingles.view(np.int64))[:_SKETCH_SIZE]


def _find_near_duplicates(articles: DataFrame) -> DataFrame:
    """Return ``host`` and ``article`` for all but one page in each near-duplicate group, without pairwise comparison.

    A text that mostly overlaps other pages is keyed by its *anchor*: the smallest of its shingles with a frequency near
    the median, which excludes both edits and host-wide boilerplate. Near-duplicates share the same anchors.
    """
    page_cols = ["host", "article", "headline", "headed"]
    parts = articles.select(
        *page_cols, F.posexplode("sketches").alias("part", "sketch")
    )
    shingles = parts.select(*page_cols, "part", F.explode("sketch").alias("shingle"))
    shared_shingles = stored(
        shingles.groupBy("host", "shingle")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )
    shingle_with_count = F.struct(
        F.coalesce("copies", F.lit(1)).alias("seen"), "shingle"
    )
    sketches = join_lookup(shingles, shared_shingles, ["host", "shingle"]).groupBy(
        *page_cols, "part"
    )
    sketches = sketches.agg(
        F.sort_array(F.collect_list(shingle_with_count)).alias("sketch"),
        (F.count("copies") / F.count("*")).alias("share"),
    )
    median = F.get("sketch", (F.size("sketch") / 2).cast("int"))["seen"]
    near_median = F.filter(
        "sketch",
        lambda entry: (2 * entry["seen"] > median) & (entry["seen"] < 2 * median),
    )
    page_anchors = sketches.groupBy(*page_cols).agg(
        F.min("share").alias("share"),
        F.sort_array(F.collect_list(F.array_min(near_median["shingle"]))).alias(
            "anchors"
        ),
    )
    ignore_headline = F.col("headed") & (F.col("share") >= RETITLED_DUPLICATE_THRESHOLD)
    group_key = F.xxhash64("anchors", F.when(~ignore_headline, F.col("headline")))
    candidates = stored(
        page_anchors.where(F.col("share") >= NEAR_DUPLICATE_THRESHOLD).select(
            "host", "article", group_key.alias("group")
        )
    )
    canonical = candidates.groupBy("host", "group").agg(
        F.min("article").alias("article")
    )
    return candidates.join(canonical, ["host", "article"], "left_anti").drop("group")


def _align_blocks(outlines: DataFrame) -> DataFrame:
    """Align each outline to its ``seed`` column and return one row per block with its slot."""

    @F.arrow_udf("array<long>")
    def align(skeletons: pa.Array, seeds: pa.Array) -> pa.Array:
        pairs = list(zip(skeletons.to_pylist(), seeds.to_pylist()))
        aligned = {pair: slots(*map(json.loads, pair)) for pair in set(pairs)}
        return pa.array([aligned[pair] for pair in pairs], pa.list_(pa.int64()))

    def build_block(node_idx: Column, block_idx: Column) -> Column:
        return F.struct(
            F.get("slots", node_idx).alias("slot"),
            F.get("texts", block_idx).alias("text"),
            F.get("chars", block_idx).alias("chars"),
        )

    aligned = outlines.withColumn("slots", align("skeleton", "seed"))
    return aligned.select(
        "host",
        "article",
        F.col("copies").alias("pages"),
        F.inline(F.transform("nodes", build_block)),
    )


def _compute_slot_statistics(blocks: DataFrame) -> DataFrame:
    """Return the weight and constant texts of each recurring slot. Output per host is at most 100 pages' worth."""
    min_count = F.greatest(F.lit(2), RECURRING_SLOT_RATIO * F.col("pages"))
    text_counts = blocks.groupBy("host", "pages", "slot", "text").agg(
        F.count("*").alias("copies")
    )
    recurring = stored(text_counts.where(F.col("copies") >= min_count).drop("pages"))
    page_slots = join_lookup(blocks, recurring, ["host", "slot", "text"]).groupBy(
        "host", "pages", "slot", "article"
    )
    page_slots = page_slots.agg(
        F.sum(F.when(F.isnull("copies"), F.col("chars")).otherwise(0)).alias("varying")
    )
    totals = page_slots.groupBy("host", "pages", "slot").agg(
        F.count("*").alias("filled"),
        F.count_if(F.col("varying") == 0).alias("constant"),
        F.avg("varying").alias("varying"),
    )
    texts_by_slot = recurring.groupBy("host", "slot").agg(
        F.collect_list(F.struct("text", "copies")).alias("texts")
    )
    is_template = F.col("constant") >= CONSTANT_TEXT_RATIO * F.col("filled")
    weight = F.when(is_template, 0.0).otherwise(F.col("varying"))
    constant_entries = F.filter(
        "texts",
        lambda text: is_template
        | (text["copies"] >= CONSTANT_TEXT_RATIO * F.col("pages")),
    )
    constant_texts = F.coalesce(F.sort_array(constant_entries["text"]), F.array())
    slot = F.struct(
        "slot", weight.alias("weight"), constant_texts.alias("constant_texts")
    )
    recurring_slots = totals.where(F.col("filled") >= min_count).join(
        texts_by_slot, ["host", "slot"], "left"
    )
    return recurring_slots.select("host", slot.alias("slot"))


def _extract_article_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parse_wrapper = lru_cache(_ALIGNMENT_CACHE_SIZE)(Wrapper.from_json)

    @lru_cache(_ALIGNMENT_CACHE_SIZE)
    def align(skeleton: str, wrapper_json: str | None) -> list[int]:
        return slots(json.loads(skeleton), parse_wrapper(wrapper_json).seed)

    for chunk in iter_chunks(batches, "html"):
        texts = []
        for html, wrapper_json in zip(
            chunk["html"].to_pylist(), chunk["wrapper"].to_pylist()
        ):
            root, blocks = parse_html(html)
            page_slots = align(json.dumps(root.skeleton()), wrapper_json)
            texts.append(
                extract_main_text(root, blocks, page_slots, parse_wrapper(wrapper_json))
            )
        yield chunk.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
