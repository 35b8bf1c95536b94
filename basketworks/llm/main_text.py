"""Extract the main text of web pages using per-host template detection.

Pages on the same host share a template. Each page scores its containers and votes for the best one, identified by its
normalised path of tags and classes. Spark aggregates the votes per host, and a second pass extracts each page's text
using the winning paths. This finds a short article even when the comments below it are longer, and identifies a
container as template boilerplate when its text is identical across different articles.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
)

from basketworks.llm.columns import (
    carried,
    apply_document_udf,
    sanitize_text,
    select_with_passthrough,
)
from basketworks.llm.furniture import (
    COMMENT_WORDS,
    CONTENT_WORDS,
    BoilerplateEvidence,
    is_suspected_boilerplate,
)
from basketworks.llm.html_blocks import (
    HEADING_TAGS,
    Element,
    TextRun,
    parse_html,
    totals,
    subtree_mask,
)
from basketworks.operators.skew import lookup_join
from basketworks.workspace import materialize_table

# Score multipliers for class/id keywords and semantic elements.
SUSPECT_SHARE = 0.1
CONTENT_WORD_BONUS = 1.5
TAG_BONUS = {"article": 3.2, "main": 2.1}
# Score multiplier for text in the same container as the page title.
TITLE_BONUS = 2
# Keywords that mark a lower-level heading as the title, or a paragraph in the article header as the lead.
TITLE_WORDS = frozenset({"headline", "title"})
LEAD_WORDS = frozenset({"dek", "intro", "lead", "lede", "standfirst"})
# Containers that are normally part of the surrounding text.
INSET_TAGS = frozenset({"dl", "figure", "ol", "table", "ul"})
INSET_BONUS = 0.4
# Fraction of a container's score that propagates to its parent container.
PARENT_SHARE = 0.5
# A container with multiple links is a menu if its link density exceeds this threshold.
MENU_LINK_DENSITY = 0.7
# Text counts as template text only if it is identical on at least this many pages, spanning different articles.
MIN_TEMPLATE_PAGES = 3
# Pages count as the same article if they share their main headings, or differ only in blocks shorter than this.
PARAGRAPH_CHARS = 80

_SERIAL_NUMBER_RE = re.compile(r"(?<=[-_])\d+$|\d{4,}")
_PAGE_VOTE_SCHEMA = "choices array<long>, texts array<struct<path: long, text_hash: long>>, headings long, paragraphs long"
_BODY_INDEX = 0


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without credentials, port or leading `www.`, or null if it has none."""
    host = regexp_extract(
        lower(trim(url)), r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return nullif(regexp_replace(host, r"^www\.|\.$", ""), lit(""))


def extract_main_text(
    pages: DataFrame, min_share: float = 0.1, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the main `text` and its length in code points, `n_chars`, for each row of `pages` (url, html).

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    Null, empty and textless pages yield an empty string. A page with no host, or with none of its host's winning paths,
    falls back to its own highest-scoring container. Duplicate rows each vote and each produce an output row.
    """
    input_df = pages.select(
        carried(keep),
        extract_host(col("url")).alias("host"),
        sanitize_text("html").alias("html"),
    )
    templates_df = materialize_table(infer_host_templates(input_df, min_share))
    joined_df = lookup_join(
        input_df, templates_df, ["host"], spread_by="carried", how="left"
    )
    text = apply_document_udf(
        _extract_page_text, "string", col("html"), col("winners"), col("fixed")
    )
    extracted_df = joined_df.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )
    return select_with_passthrough(extracted_df, "text", "n_chars")


def infer_host_templates(pages: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Return each host's content paths (`winners`, best first) and static paths (`fixed`) from `pages` (host, html).

    Paths are 64-bit hashes. Each page votes for its top-ranked non-static path. A host may have several templates, so
    every path with at least two votes and `min_share` of the host's pages wins. Ties are broken by the lower hash.
    """
    parsed_df = pages.filter("host IS NOT NULL").withColumn(
        "ballot", apply_document_udf(_compute_page_vote, _PAGE_VOTE_SCHEMA, col("html"))
    )
    votes_df = materialize_table(parsed_df.select("host", "ballot.*"))
    hosts_df = materialize_table(_find_static_paths(votes_df))
    joined_df = lookup_join(votes_df, hosts_df, ["host"], spread_by="texts")
    vote = get(array_except("choices", "fixed"), 0).alias("path")
    vote_counts_df = (
        joined_df.groupBy("host", "n_pages", vote).count().filter("path IS NOT NULL")
    )
    winners_df = vote_counts_df.filter(
        col("count") >= greatest(lit(2), min_share * col("n_pages"))
    )
    ranked_paths = sort_array(collect_list(struct(-col("count"), "path")))["path"]
    return hosts_df.drop("n_pages").join(
        winners_df.groupBy("host").agg(ranked_paths.alias("winners")), "host", "left"
    )


def _find_static_paths(votes_df: DataFrame) -> DataFrame:
    """Return each host's `n_pages` and the paths with constant text on at least half of them, across distinct articles."""

    def has_multiple_values(col_name: str) -> Column:
        return F.min(col_name) != F.max(col_name)

    by_path = votes_df.select(
        "host", "headings", "paragraphs", inline("texts")
    ).groupBy("host", "path")
    is_constant_across_articles = (
        has_multiple_values("headings")
        & has_multiple_values("paragraphs")
        & ~has_multiple_values("text_hash")
    )
    path_stats_df = materialize_table(
        by_path.agg(
            count("*").alias("n_seen"),
            is_constant_across_articles.alias("outlasts_story"),
        )
    )
    hosts_df = path_stats_df.filter(col("path") == _BODY_INDEX).selectExpr(
        "host", "n_seen AS n_pages"
    )
    is_static = expr("outlasts_story AND 2 * n_seen >= n_pages") & (
        col("n_seen") >= MIN_TEMPLATE_PAGES
    )
    by_host = lookup_join(path_stats_df, hosts_df, ["host"], spread_by="path").groupBy(
        "host", "n_pages"
    )
    return by_host.agg(collect_list(when(is_static, col("path"))).alias("fixed"))


def _compute_page_vote(html: str) -> tuple[list[int], list[tuple[int, int]]]:
    page = _Page(html)
    return page.choices(), page.text_hashes(), *page.story()


def _extract_page_text(
    html: str, winners: list[int] | None, fixed: list[int] | None
) -> str:
    page = _Page(html, frozenset(fixed or ()))
    runs = page.main_runs(winners or ())
    if fixed and runs and all(page.in_heading[run.element] for run in runs):
        # Only headings remain, so the static text under the title is the article, however many pages share it.
        runs = _Page(html).main_runs(())
    return "\n\n".join(_merge_runs_into_blocks(runs))


def _merge_runs_into_blocks(runs: Iterable[TextRun]) -> list[str]:
    texts = (
        " ".join("".join(run.text for run in block).split())
        for _, block in groupby(runs, lambda run: run.block)
    )
    return list(filter(None, texts))


def _path_segment(element: Element) -> str:
    """Return an element's path segment, stripping serial numbers because they vary between pages of one template."""
    names = element.classes or ("#" + element.identifier,)
    return ".".join(
        [element.tag, *sorted({_SERIAL_NUMBER_RE.sub("", name) for name in names})]
    )


def _is_named_paragraph(element: Element) -> bool:
    """Check for a paragraph with a CSS class. It cannot win a vote, but it can be static template text."""
    return element.tag == "p" and bool(element.classes)


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in element.words


def _score_multiplier(element: Element) -> float:
    if element.tag in INSET_TAGS:
        return INSET_BONUS
    return TAG_BONUS.get(
        element.tag, CONTENT_WORD_BONUS if element.words & CONTENT_WORDS else 1.0
    )


class _Page:
    """A parsed page with its boilerplate filtered out and its containers scored."""

    def __init__(self, html: str, fixed: frozenset[int] = frozenset()) -> None:
        self.elements, runs = parse_html(html)
        self.paths = [_BODY_INDEX]
        for index, element in enumerate(self.elements[1:], 1):
            parent_path = self.paths[element.parent]
            has_path = element.container == index or _is_named_paragraph(element)
            self.paths.append(
                xxhash.xxh64_intdigest(_path_segment(element).encode(), parent_path)
                >> 1
                if has_path
                else parent_path
            )
        self.in_heading = subtree_mask(
            self.elements,
            {i for i, el in enumerate(self.elements) if el.tag in HEADING_TAGS},
        )
        self.dropped, self.doubted = self._furniture(runs, fixed)
        self.runs = [run for run in runs if not self.dropped[run.element]]
        headings = [
            i
            for i, element in enumerate(self.elements)
            if element.tag == "h1" and not self.dropped[i]
        ]
        self.titles = {
            self._above(index): index for index in headings if self._above(index)
        }
        self.scores = self._scores()

    def _wrappers(self, text_chars: list[int], n_titles: list[int]) -> set[int]:
        """Find apparent boilerplate that wraps the article, such as a page-wide form or a div named after its sidebar.

        A wrapper contains a title and most of the page's non-link text (`text_chars`). If it has the only title, or is
        a form or contains an article and has the only headings, its text need only exceed the text outside all
        boilerplate, so long comment sections do not affect the result.
        """
        elements = self.elements
        n_articles = totals(
            elements, [element.tag == "article" for element in elements]
        )
        keyword_matches = {
            i
            for i, el in enumerate(elements)
            if is_suspected_boilerplate(el) and el.words.isdisjoint(COMMENT_WORDS)
        }
        keyword_matches = set(filter(n_articles.__getitem__, keyword_matches))
        forms = {
            index for index, element in enumerate(elements) if element.tag == "form"
        }
        candidates = [
            i
            for i, el in enumerate(elements)
            if el.furniture and (n_titles[i] or i in keyword_matches or i in forms)
        ]
        if not candidates:
            return set()
        in_boilerplate = subtree_mask(
            self.elements,
            {index for index, element in enumerate(elements) if element.furniture},
        )
        is_heading = [element.tag in HEADING_TAGS for element in elements]
        content_indices = [
            index for index, inside in enumerate(in_boilerplate) if not inside
        ]
        content_chars = sum(text_chars[i] for i in content_indices)
        has_content_heading = any(is_heading[i] for i in content_indices)
        subtree_chars = totals(self.elements, text_chars)
        n_headings = totals(self.elements, is_heading)
        non_heading_chars = totals(
            self.elements,
            [
                0 if inside else size
                for size, inside in zip(text_chars, self.in_heading)
            ],
        )
        n_content_markers = totals(
            self.elements, [_score_multiplier(element) > 1 for element in elements]
        )

        def wraps_article(index: int) -> bool:
            if n_titles[index] and 2 * subtree_chars[index] > subtree_chars[0]:
                return True
            has_all_titles = n_titles[index] == n_titles[0] or index in keyword_matches
            has_only_title = (
                has_all_titles and n_headings[index] and not has_content_heading
            )
            is_plausible = (
                has_only_title
                and n_content_markers[index]
                and not elements[index].hidden
            )
            return bool(is_plausible) and non_heading_chars[index] > content_chars

        return {
            index
            for index in candidates
            if not _is_header(elements[index]) and wraps_article(index)
        }

    def _furniture(
        self, runs: list[TextRun], fixed: frozenset[int]
    ) -> tuple[list[bool], list[bool]]:
        """Return per-element masks of definite boilerplate (including menus, comments and static text) and suspected."""
        elements = self.elements
        own_text_chars = [0] * len(elements)
        own_link_chars = [0] * len(elements)
        for run in runs:
            (own_link_chars if run.in_link else own_text_chars)[run.element] += len(
                run.text.strip()
            )
        text_chars = totals(self.elements, own_text_chars)
        link_chars = totals(self.elements, own_link_chars)
        n_links = totals(self.elements, [element.tag == "a" for element in elements])
        n_titles = totals(
            self.elements, [element.tag in ("h1", "main") for element in elements]
        )
        is_data_cell = [
            el.tag in ("td", "th") and text_chars[i] > 0 and not link_chars[i]
            for i, el in enumerate(elements)
        ]
        n_data_cells = totals(elements, is_data_cell)
        evidence = BoilerplateEvidence(elements, runs, text_chars, link_chars)
        for index in list(evidence.furniture()):
            elements[index].furniture = True
        wrappers = self._wrappers(own_text_chars, n_titles)
        # Untitled articles next to or inside the titled article are comments and teasers.
        titled_articles = {
            i
            for i, element in enumerate(elements)
            if element.tag == "article" and n_titles[i]
        }
        untitled_articles = {
            i for i, element in enumerate(elements) if element.tag == "article"
        } - titled_articles
        in_article = subtree_mask(elements, titled_articles | untitled_articles)

        dropped = [False]
        in_content_header = [False]
        follows_article = False
        for index, element in enumerate(elements[1:], 1):
            parent = element.parent
            is_generic_container = (
                element.container == index
                and not n_titles[index]
                and element.tag != "article"
            )
            is_menu = n_links[index] > 1 and link_chars[index] > MENU_LINK_DENSITY * (
                link_chars[index] + text_chars[index]
            )
            is_tabular = element.tag == "td" or n_data_cells[index]
            is_static = self.paths[index] in fixed and element.tag not in INSET_TAGS
            is_boilerplate = (
                (element.furniture and index not in wrappers)
                or (is_generic_container and is_menu and not is_tabular)
                or (
                    is_static and (is_generic_container or _is_named_paragraph(element))
                )
                or (follows_article and index in untitled_articles)
            )
            # An article or section header is boilerplate, except for its headings and lead paragraph.
            has_content_parent = (
                in_article[parent]
                or elements[parent].tag == "section"
                or _score_multiplier(elements[parent]) > 1
            )
            is_content_header = (
                _is_header(element) and not dropped[parent] and has_content_parent
            )
            in_content_header.append(
                is_content_header or (in_content_header[parent] and not is_boilerplate)
            )
            is_exempt = in_content_header[parent] and (
                element.tag in HEADING_TAGS or not LEAD_WORDS.isdisjoint(element.words)
            )
            dropped.append(is_boilerplate or (dropped[parent] and not is_exempt))
            follows_article |= index in titled_articles and not dropped[index]
        return dropped, evidence.doubted(n_titles, wrappers)

    def _scores(self) -> dict[int, float]:
        """Score each container, in document order: non-link text plus a share of child scores, times its multiplier."""
        scores = {
            i: 0.0
            for i, element in enumerate(self.elements)
            if element.container == i and not self.dropped[i]
        }
        for run in self.runs:
            if (
                container := self.elements[run.element].container
            ) in scores and not run.in_link:
                weight = (
                    SUSPECT_SHARE
                    if self.doubted[run.element]
                    else TITLE_BONUS if container in self.titles else 1
                )
                scores[container] += len(run.text.strip()) * weight
        for index in reversed(scores):
            element = self.elements[index]
            if index and (parent := self._above(index)) in scores:
                is_plain = element.tag in ("div", "section") and not element.words
                is_part_of_parent = element.tag in INSET_TAGS or (
                    is_plain and _score_multiplier(self.elements[parent]) > 1
                )
                scores[parent] += scores[index] * (
                    1.0 if is_part_of_parent else PARENT_SHARE
                )
            scores[index] *= _score_multiplier(element)
        return scores

    def _above(self, index: int) -> int:
        return self.elements[self.elements[index].parent].container

    def _best(self, containers: Sequence[int]) -> int:
        return max(reversed(containers), key=self.scores.get)

    def choices(self) -> list[int]:
        """Return candidate paths by descending score, excluding ancestors of higher-ranked containers."""
        paths, visited = [], set()
        for index in sorted(reversed(self.scores), key=self.scores.get, reverse=True):
            if self.scores[index] and index not in visited:
                paths.append(self.paths[index])
            while index not in visited:
                visited.add(index)
                index = self.elements[index].parent
        return list(dict.fromkeys(paths))

    def text_hashes(self) -> list[tuple[int, int]]:
        """Return (path, hash of all text under it) for the body and every other path that contains text."""
        hashes = [0] * len(self.elements)
        hash_by_path = Counter({_BODY_INDEX: 0})
        for run in self.runs:
            if text := run.text.strip():
                hashes[run.element] += xxhash.xxh3_64_intdigest(text.encode())
        hashes = totals(self.elements, hashes)
        paragraphs = [
            index
            for index, element in enumerate(self.elements)
            if _is_named_paragraph(element)
        ]
        for index in filter(hashes.__getitem__, [*self.scores, *paragraphs]):
            hash_by_path[self.paths[index]] += hashes[index]
        return [(path, total % 2**63) for path, total in hash_by_path.items()]

    def story(self) -> tuple[int, int]:
        """Fingerprint the article as (main headings hash, paragraphs hash). Missing headings fall back to paragraphs."""
        in_title = subtree_mask(
            self.elements,
            {i for i, el in enumerate(self.elements) if el.tag in ("h1", "h2")},
        )
        paragraphs = [
            block
            for block in _merge_runs_into_blocks(self.runs)
            if len(block) >= PARAGRAPH_CHARS
        ]
        headings = (
            _merge_runs_into_blocks(run for run in self.runs if in_title[run.element])
            or paragraphs
        )
        return tuple(
            xxhash.xxh3_64_intdigest("\n".join(blocks).encode()) >> 1
            for blocks in (headings, paragraphs)
        )

    def _elected(self, winners: Sequence[int]) -> int:
        """Select the container at the first path in `winners` found on this page, falling back to the page's best.

        Templates share their outer wrappers, so a later winner nested in the first replaces it if it scores higher.
        """
        container_by_path = {
            self.paths[index]: index
            for index in sorted(self.scores, key=self.scores.get)
        }
        page_best = self._best(list(self.scores))
        selected, *candidates = [
            container_by_path[path] for path in winners if path in container_by_path
        ] or [page_best]
        for candidate in candidates:
            if (
                self.scores[candidate] > self.scores[selected]
                and subtree_mask(self.elements, {selected})[candidate]
            ):
                selected = candidate
        # A page with semantic article markup uses a different template from the plain containers its host voted for.
        prefer_semantic_tag = (
            self.elements[page_best].tag in TAG_BONUS
            and _score_multiplier(self.elements[selected]) == 1
        )
        return (
            page_best
            if prefer_semantic_tag and selected not in self.titles
            else selected
        )

    def _title_before(self, selected: int) -> set[int]:
        """Find the nearest title before a container with no opening heading, if they share a container below the body."""
        in_selected, outermost = subtree_mask(self.elements, {selected}), selected
        while self._above(outermost):
            outermost = self._above(outermost)
        headings = [
            i
            for i, element in enumerate(self.elements)
            if element.tag in HEADING_TAGS and not self.dropped[i]
        ]
        titles = [i for i in headings if self.elements[i].tag == "h1" and i > outermost]
        if not titles and (parent := self._above(selected)):
            titles = [
                i
                for i in headings
                if self._above(i) == parent and self.elements[i].words & TITLE_WORDS
            ]
        first_element = next(
            (
                run.element
                for run in self.runs
                if in_selected[run.element] and run.text.strip()
            ),
            None,
        )
        if (
            first_element is None
            or subtree_mask(self.elements, set(headings))[first_element]
            or any(in_selected[index] for index in titles)
        ):
            return set()
        return set([index for index in titles if index < selected][-1:])

    def main_runs(self, winners: Sequence[int]) -> list[TextRun]:
        """Return the text runs of the selected container, others with its path and classes, and any adjacent title."""
        selected = self._elected(winners)
        signature = (self.paths[selected], self.elements[selected].classes or None)
        content_roots = {selected}
        content_roots.update(
            index
            for index in self.scores
            if (self.paths[index], self.elements[index].classes) == signature
        )
        if selected not in self.titles and self._above(selected) in self.titles:
            content_roots.add(self.titles[self._above(selected)])
        elif selected not in self.titles:
            content_roots |= self._title_before(selected)
        in_content = subtree_mask(self.elements, content_roots)
        return [run for run in self.runs if in_content[run.element]]
