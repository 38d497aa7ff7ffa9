"""Weight each line of an HTML page by how strongly the markup suggests it is main content.

Comment sections and sidebars can be as text-dense as an article, so density ratios alone cannot separate them. Only
landmark elements, such as `nav`, exclude a line. Attribute names and layout just lower its weight, leaving the final
decision to text density.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise

from clientbook.llm.html_lines import HEADING_TAGS, LANDMARK_TAGS, Block, Line

# Weight factors for, in order: a name that could be a section title, such as "related-work"; text outside any
# paragraph; elements named or structured like boilerplate; and content outside the article.
AMBIGUOUS = 0.9
BARE = 0.7
FURNITURE = 0.25
BESIDE = 0.1

# Score multiplier for a container that directly follows a headline, used when locating the article.
_HEADLINE_BONUS = 5

# If no other container has this much text, one with a boilerplate name can still be selected as the article.
_SHORT_TEXT_CHARS = 120

# A standalone container among paragraphs is treated as an ad if its link density exceeds this threshold.
_AD_LINK_DENSITY = 0.2

# In an article header, a shorter line that is neither a heading nor a sentence is treated as a byline or date.
_BYLINE_CHARS = 60

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply respond share sidebar "
    "social sponsor sponsored subscribe toolbar".split()
)

# A class with one of these prefixes describes the element's context or topic, as in "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())

# Matches subheadings that start a comment section.
_COMMENTS_HEADING = re.compile(
    r"(?:(?:readers?'? |user )comments|comments ?\(\d+\)|\d+ (?:comments?|reply|replies|responses?)"
    r"|leave a (?:comment|reply)):?",
    re.IGNORECASE,
)
_COUNT_HEADING = re.compile(r"\d{1,3} \w+:?|\w+ ?\(\d{1,3}\):?")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _with_ancestors(blocks: Iterable[Block]) -> set[Block]:
    """Return the given blocks and all their ancestors."""
    visited = set()
    for block in blocks:
        while block and block not in visited:
            visited.add(block)
            block = block.parent
    return visited


class _Page:
    """A parsed page with a weight factor per block, which also applies to the block's descendants."""

    def __init__(self, lines: Sequence[Line], blocks: Sequence[Block]):
        self.lines = lines
        self.blocks = [block for block in blocks[1:] if block.end > block.start]
        self.declares_article = any(
            block.tag in ("article", "main") for block in blocks
        )
        # Map each block to its nearest non-prose container and to its enclosing `article` or `main`.
        self.box = {blocks[0]: blocks[0]}
        self.declared = {blocks[0]: None}
        for block in self.blocks:
            self.box[block] = self.box[block.parent] if block.is_prose else block
            self.declared[block] = (
                block
                if block.tag in ("article", "main")
                else self.declared[block.parent]
            )
        self.factors = {
            block: self._name_factor(block) if block.attributes else 1.0
            for block in self.blocks
        }
        self._rule_out_landmarks()
        for block in (*self._posts(), *self._under_comments_heading()):
            self.factors[block] = min(self.factors[block], FURNITURE)

    def _in_article(self, block: Block) -> bool:
        return bool(self.declared[block]) and self.declared[block].tag == "article"

    def _opening_tag(self, block: Block) -> str:
        return self.lines[block.start].block.tag

    def _name_factor(self, block: Block) -> float:
        if (
            block.tag in ("body", "main", "h1")
            or self._in_article(block)
            and self._opening_tag(block) == "h1"
        ):
            return 1.0
        factors = [1.0]
        for attr in ("class", "id", "role"):
            may_be_title = (
                block.tag in ("article", "section")
                or attr == "id"
                and self._opening_tag(block) in HEADING_TAGS
            )
            for name in (block.attributes.get(attr) or "").split():
                tokens = [token.lower() for token in _NAME_PARTS.findall(name)]
                if (
                    not _BOILERPLATE_WORDS.isdisjoint(tokens)
                    and tokens[0] not in _QUALIFIERS
                ):
                    factors.append(
                        AMBIGUOUS
                        if may_be_title and not _BOILERPLATE_WORDS.issuperset(tokens)
                        else FURNITURE
                    )
        return min(factors)

    def _rule_out_landmarks(self) -> None:
        """Exclude landmark elements and nested articles, which are treated as comments.

        A landmark that contains the article is kept, since it is either an unclosed tag or a page wrapper.
        """
        h1_ancestors = _with_ancestors(
            block for block in self.blocks if block.tag == "h1"
        )
        wrappers = _with_ancestors(
            b
            for b in self.blocks
            if b.tag == "main" or b.tag == "article" and b in h1_ancestors
        )
        boilerplate_ancestors = _with_ancestors(
            b.parent
            for b in self.blocks
            if b.tag in LANDMARK_TAGS or self.factors[b] == FURNITURE
        )
        cum_chars = [0, *accumulate(line.own_chars for line in self.lines)]
        for block in self.blocks:
            if block.tag == "article":
                is_excluded = self._in_article(block.parent)
            elif block.tag == "header":
                is_excluded = not self.declared[block]
            else:
                has_most_text = (
                    2 * (cum_chars[block.end] - cum_chars[block.start]) > cum_chars[-1]
                )
                is_wrapper = has_most_text and (
                    block in h1_ancestors
                    or block.tag == "form"
                    and block in boilerplate_ancestors
                )
                is_excluded = block.tag in LANDMARK_TAGS and not is_wrapper
            if is_excluded and block not in wrappers:
                self.factors[block] = 0.0

    def _posts(self) -> Iterable[Block]:
        """Yield likely comments and teasers.

        These are adjacent containers of the same kind, each either an `article` or starting with a link or byline.
        """

        def is_post(block: Block) -> bool:
            if block.is_prose or block.tag == "section" or block.end - block.start < 2:
                return False
            first = self.lines[block.start]
            has_byline = (
                not first.block.is_prose
                and first.block is not block
                and len(first.text) < _BYLINE_CHARS
            )
            return first.block.tag != "h1" and (
                block.tag == "article" or first.is_link or has_byline
            )

        for parent in self.box:
            for left, right in pairwise(parent.children):
                if is_post(left) and left.kind == right.kind and is_post(right):
                    yield from (left, right)

    def _under_comments_heading(self) -> Iterable[Block]:
        """Yield each heading like "3 comments" and its following siblings, up to the next same-level or higher heading.

        Outside an `article`, a count next to any word matches, unless the page has numbered headings.
        """
        headings = {
            block: self.lines[block.start].text
            for block in self.blocks
            if block.tag in HEADING_TAGS
        }
        is_numbered = sum(heading[0].isdigit() for heading in headings.values()) > 1
        heading_tag_by_parent: dict[Block, str] = {}
        for block in self.blocks:
            if block in headings and block.tag <= heading_tag_by_parent.get(
                block.parent, "h6"
            ):
                heading_tag_by_parent.pop(block.parent, None)
                count_match = (
                    not is_numbered
                    and not self._in_article(block)
                    and _COUNT_HEADING.fullmatch(headings[block])
                )
                if block.tag != "h1" and (
                    count_match or _COMMENTS_HEADING.fullmatch(headings[block])
                ):
                    heading_tag_by_parent[block.parent] = block.tag
            if block.parent in heading_tag_by_parent:
                yield block

    def line_factors(self) -> list[float]:
        """Return the product of the enclosing blocks' factors for each line."""
        products: dict[Block, float] = {}
        for block in self.blocks:
            products[block] = products.get(block.parent, 1.0) * self.factors[block]
        return [products.get(line.block, 1.0) for line in self.lines]

    def core(self) -> Block | None:
        """Return the container with the most weighted text, preferring one in an `article` or `main` with a headline.

        Boilerplate is selected only if there is almost no other text, and never outside an explicit `article` or
        `main` when the page has one.
        """
        weighted_chars = Counter()
        content_containers = set()
        after_headline = set()
        titled_articles = set()
        follows_headline = False
        for line, factor in zip(self.lines, self.line_factors()):
            container, article = self.box[line.block], self.declared[line.block]
            outside_article = self.declares_article and not article
            if factor > (FURNITURE if outside_article else 0) and line.own_chars:
                weighted_chars[container] += (
                    line.own_chars * factor * (BESIDE if outside_article else 1)
                )
                content_containers.update([container] if factor > FURNITURE else [])
                after_headline.update([container] if follows_headline else [])
                follows_headline = line.block.tag == "h1"
                titled_articles.update(
                    [article] if follows_headline and article else []
                )

        def rank_key(container: Block) -> tuple[bool, float, float]:
            score = weighted_chars[container] * (
                _HEADLINE_BONUS if container in after_headline else 1
            )
            return (
                self.declared[container] in titled_articles,
                (
                    score
                    if container in content_containers
                    else min(score, _SHORT_TEXT_CHARS)
                ),
                score,
            )

        return max(weighted_chars, key=rank_key, default=None)

    def extent(self, core: Block, factors: Sequence[float]) -> range:
        """Return the article's line range, expanding from `core` through its ancestors while it looks incomplete."""
        content_chars = [
            line.own_chars * (factor > FURNITURE)
            for line, factor in zip(self.lines, factors)
        ]
        tags = [line.block.tag for line in self.lines]
        cum_chars = [0, *accumulate(content_chars)]
        cum_paragraphs = [
            0,
            *accumulate(
                bool(size) and tag not in HEADING_TAGS
                for size, tag in zip(content_chars, tags)
            ),
        ]
        h1_indices = [
            i for i in range(core.end) if tags[i] == "h1" and factors[i] > FURNITURE
        ]
        headline_idx = next(
            (i for i in h1_indices if i >= core.start),
            h1_indices[-1] if h1_indices else None,
        )

        def count_chars(block: Block) -> int:
            return cum_chars[block.end] - cum_chars[block.start]

        def is_continuation(block: Block, sibling: Block) -> bool:
            same_kind = sibling.kind == block.kind and (
                block.tag == "section" or bool(block.kind[1])
            )
            later_and_longer = sibling.start >= block.end and count_chars(
                sibling
            ) > count_chars(block)
            return (
                same_kind
                or later_and_longer
                and self._opening_tag(sibling) not in HEADING_TAGS - {"h2"}
            )

        def is_partial(block: Block) -> bool:
            parent = block.parent
            lacks_headline = (
                headline_idx is not None and parent.start <= headline_idx < block.start
            )
            # At the top level of a page, a headline above a menu is the site name.
            if lacks_headline and parent.tag in ("page", "body"):
                lacks_headline = not any(
                    line.is_menu_entry
                    for line in self.lines[headline_idx : block.start]
                )
            if scope.tag == "article" or lacks_headline:
                return lacks_headline
            siblings = (
                sibling
                for sibling in parent.children
                if sibling is not block and count_chars(sibling)
            )
            return cum_paragraphs[block.end] - cum_paragraphs[block.start] < 2 or any(
                is_continuation(block, sibling) for sibling in siblings
            )

        scope = self.declared[core] if self._in_article(core) else core
        for block, parent in pairwise(scope.outwards()):
            if (
                block.tag == "main"
                or count_chars(parent) > count_chars(block)
                and not is_partial(block)
            ):
                break
            scope = parent if count_chars(parent) > count_chars(block) else scope
        # Outside `article` and `main`, anything before the headline is site boilerplate.
        return range(
            (
                scope.start
                if self.declared[scope]
                else max(scope.start, headline_idx or 0)
            ),
            scope.end,
        )

    def shape_factor(self, line: Line, core: Block, is_mostly_prose: bool) -> float:
        container = self.box[line.block]
        if container.tag == "header" and line.block.tag not in HEADING_TAGS:
            return (
                FURNITURE
                if len(line.text) < _BYLINE_CHARS and line.text[-1] not in ".!?"
                else 1.0
            )
        if (
            line.block.is_prose
            or container is core
            or container.tag in ("article", "section")
            or not is_mostly_prose
        ):
            return 1.0
        return (
            FURNITURE if line.link_chars > _AD_LINK_DENSITY * len(line.text) else BARE
        )


def line_weights(lines: Sequence[Line], blocks: Sequence[Block]) -> list[float]:
    """Return a weight from 0 to 1 for each line of a page."""
    page = _Page(lines, blocks)
    if not (core := page.core()):
        return [0.0] * len(lines)
    # Blocks enclosing the article are wrappers, so they are not penalised regardless of their names.
    page.factors |= dict.fromkeys(core.outwards(), 1.0)
    factors = page.line_factors()
    article_range = page.extent(core, factors)
    is_mostly_prose = (
        sum(
            line.own_chars * (2 * line.block.is_prose - 1)
            for line in lines[core.start : core.end]
        )
        > 0
    )
    return [
        factor
        * page.shape_factor(line, core, is_mostly_prose)
        * (1.0 if i in article_range else BESIDE)
        for i, (line, factor) in enumerate(zip(lines, factors))
    ]
