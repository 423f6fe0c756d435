"""Select the template slots that make up a page's article.

The article body is the container whose slots hold the most distinct non-link text across the host,
per occurrence of the container. A short article therefore outscores a long advert, and also
comments, whose container repeats. Elements missing from the template use page-level statistics.
"""

from bisect import bisect
from collections import Counter

from meterworks.llm.pages.outline import (
    ARTICLE,
    END,
    HEADLINE,
    MAIN,
    NAMED_DIV,
    PARAGRAPH,
    TEXT,
    UNNAMED_DIV,
    Outline,
)
from meterworks.llm.pages.templates import Template

# Score multiplier for a container that also holds the headline.
_HEADLINE_BONUS = 3


def main_text(page: Outline, template: Template) -> str:
    """Return the page's article text, one block per line, excluding template text."""
    return "\n".join(
        page.texts[block] for block in _FilledTemplate(page, template).article()
    )


class _FilledTemplate:
    """A page matched to its host's template. Elements and blocks are identified by token index."""

    def __init__(self, page: Outline, template: Template) -> None:
        self._keys = page.keys
        self._kinds = page.kinds
        self._parents = page.parents
        self._prose = page.prose
        self._template = template
        self._counts = Counter(page.keys)
        self._ends = {
            page.parents[idx]: idx for idx, kind in enumerate(page.kinds) if kind == END
        }
        self._visible, idx = [], 0
        while idx < len(page.keys):
            if page.furniture[idx]:
                idx = self._ends[idx]
            elif page.kinds[idx] != END:
                self._visible.append(idx)
            idx += 1
        self._printed = {
            idx for idx in self._within(0, TEXT) if page.keys[idx] in template
        }

    def article(self) -> list[int]:
        """Return the indices of the article's text blocks."""
        scope = 0
        for landmark in (MAIN, ARTICLE):
            if len(matches := self._within(scope, landmark)) == 1:
                scope = matches[0]
        if not (blocks := self._within(scope, TEXT)):
            return []
        container, body = self._body(blocks, scope)
        self._printed -= self._copied(body)
        region = self._region(container, scope)
        excluded = self._printed | self._appendages(region, container, after=body[-1])
        # For an article directly under the page root, only the headline marks where it starts.
        start = self._loose_headline(container) if container and not region else 0
        return [
            idx
            for idx in self._within(region, TEXT)
            if idx > start and idx not in excluded
        ]

    def _body(self, blocks: list[int], scope: int) -> tuple[int, list[int]]:
        """Return the highest-scoring container and the text blocks of its largest slot."""
        page_volumes, containers = Counter(), {}
        for block in blocks:
            element = self._parents[block]
            template_token = self._template.get(self._keys[block])
            page_volumes[self._keys[element]] += (
                template_token.volume if template_token else self._prose[block]
            )
            container = (
                self._parents[element]
                if element != scope and self._is_line(element)
                else element
            )
            containers.setdefault(self._keys[element], container)
        shared_keys = page_volumes.keys() & self._template.keys()
        volumes = dict(page_volumes) | {
            key: self._template[key].volume for key in shared_keys
        }

        scores = Counter()
        for key, container in containers.items():
            scores[self._keys[container]] += volumes[key] / self._repeats(container)
        for key in {
            self._keys[self._parents[idx]] for idx in self._headlines(scope)
        } & scores.keys():
            scores[key] *= _HEADLINE_BONUS
        best_slot = max(
            containers,
            key=lambda key: (scores[self._keys[containers[key]]], volumes[key]),
        )
        return containers[best_slot], [
            idx for idx in blocks if self._keys[self._parents[idx]] == best_slot
        ]

    def _region(self, container: int, scope: int) -> int:
        """Return the body's enclosing article element, or the nearest container with its headline."""
        ancestors = [container]
        while ancestors[-1] != scope:
            ancestors.append(self._parents[ancestors[-1]])
        articles = [idx for idx in ancestors if self._kinds[idx] == ARTICLE]
        non_repeating = [
            idx for idx in ancestors if self._repeats(idx) <= 1 or idx == scope
        ]
        with_headline = [
            idx for idx in non_repeating[:3] if idx and self._headlines(idx)
        ]
        root = [0] if ancestors[1:] == [0] and self._loose_headline(container) else []
        return [*reversed(articles), *with_headline, *root, *non_repeating][0]

    def _loose_headline(self, container: int) -> int:
        """Return the last top-level headline before ``container``, or 0 if there is none."""
        top_level = (
            idx
            for idx in self._headlines(0)
            if idx < container and self._parents[idx] == 0
        )
        return max(top_level, default=0)

    def _copied(self, body: list[int]) -> set[int]:
        """Return the blocks to treat as content even if they match the template.

        These are the body's blocks, plus all blocks of an equivalence class that holds most of the
        body, since such a class comes from duplicates of one article.
        """
        group_by_block = {
            idx: self._template[self._keys[idx]].group for idx in self._printed
        }
        chars_by_group = Counter()
        for block in body:
            chars_by_group[group_by_block.get(block)] += self._prose[block]
        largest_group = max(chars_by_group, key=chars_by_group.get)
        return {
            *body,
            *(idx for idx, group in group_by_block.items() if group == largest_group),
        }

    def _appendages(self, region: int, container: int, after: int) -> set[int]:
        """Return the token indices of non-article containers after the body, such as comments.

        These are containers that start with a template label and, unless they are inside an article
        element, named containers that repeat as records or lie outside the body's container.
        """
        trailing, earlier_keys = set(), set()
        in_article = self._kinds[region] == ARTICLE
        blocks = [idx for idx, kind in enumerate(self._kinds) if kind == TEXT]
        for idx in self._within(region, NAMED_DIV, UNNAMED_DIV):
            if idx < after:
                earlier_keys.add(self._keys[idx])
            elif idx not in trailing and self._keys[idx] not in earlier_keys:
                start = bisect(blocks, idx)
                end = bisect(blocks, self._ends[idx])
                is_labelled = start < end and blocks[start] in self._printed
                is_record = end - start > 1 and self._repeats(idx) > 1
                is_separate = not in_article and (
                    is_record or idx > self._ends[container]
                )
                if is_labelled or (self._kinds[idx] == NAMED_DIV and is_separate):
                    trailing.update(range(idx, self._ends[idx]))
        return trailing

    def _headlines(self, element: int) -> list[int]:
        """Return the headlines within an element, excluding site-wide template headlines."""
        return [
            idx
            for idx in self._within(element, HEADLINE)
            if idx + 1 not in self._printed
        ]

    def _within(self, element: int, *kinds: int) -> list[int]:
        end = self._ends[element]
        return [
            idx
            for idx in self._visible
            if self._kinds[idx] in kinds and element < idx < end
        ]

    def _is_line(self, element: int) -> bool:
        """Check whether an element is part of its parent's text flow rather than a container."""
        kind = self._kinds[element]
        is_text_only_div = kind == UNNAMED_DIV and self._ends[element] == element + 2
        return (
            kind in (PARAGRAPH, HEADLINE)
            or is_text_only_div
            or self._repeats(element) > 1
        )

    def _repeats(self, element: int) -> float:
        key = self._keys[element]
        return (
            self._template[key].repeats if key in self._template else self._counts[key]
        )
