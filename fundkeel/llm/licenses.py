"""License detection from a file's own text, falling back to the license file in the nearest enclosing directory."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import named
from fundkeel.llm.batches import per_text
from fundkeel.llm.frames import materialize
from fundkeel.llm.license_templates import ALL_RIGHTS_RESERVED, build_standard_templates
from fundkeel.operators.salting import HotKeys

# Only passages containing one of these keywords are compared with the templates.
LICENSE_KEYWORDS = (
    b"licen",
    b"copyright",
    b"rights reserved",
    b"permission",
    b"redistribut",
    b"public domain",
    b"cc by",
    b"gpl",
)

# Matches license files that apply to their whole directory, such as LICENSE, COPYING.txt or LICENSE-MIT.
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)

_WORD = re.compile(rb"[a-z]+|[0-9]+")
_PARAGRAPH_BREAK = re.compile(rb"\n[^a-z0-9\n]*\n")
_SENTENCE_BREAK = re.compile(rb"\n|\. (?![0-9])")


class LicenseMatcher:
    """Inverted index of templates as TF-IDF vectors of unigrams and bigrams. IDF treats each license as a document."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] | None = None,
        min_similarity: float = 0.6,
    ) -> None:
        templates = build_standard_templates() if templates is None else templates
        self.min_similarity = min_similarity
        self._licenses = [license_id for license_id, _ in templates]
        term_counts = [_count_terms(text.encode().lower()) for _, text in templates]
        term_licenses = {
            (term, license_id)
            for license_id, counts in zip(self._licenses, term_counts)
            for term in counts
        }
        self._unseen_rarity = 1 + math.log(1 + len(set(self._licenses)))
        self._rarity = {
            term: self._unseen_rarity - math.log(1 + n)
            for term, n in Counter(t for t, _ in term_licenses).items()
        }
        self._postings = defaultdict(list)
        for template_index, counts in enumerate(term_counts):
            for term, weight in self._unit_vector(counts).items():
                self._postings[term].append((template_index, weight))

    def similarities(self, passage: bytes) -> dict[int, float]:
        """Return a lowercase passage's cosine similarity to each template sharing a term, keyed by template index."""
        scores = defaultdict(float)
        for term, weight in self._unit_vector(_count_terms(passage)).items():
            for template_index, template_weight in self._postings.get(term, ()):
                scores[template_index] += weight * template_weight
        return scores

    def best_match(self, text: bytes) -> tuple[str | None, float | None]:
        """Return the best license and score across passages. Grants outrank the often preceding "All rights reserved"."""
        matches = (
            (self._licenses[template_index], round(score, 9))
            for passage in set(_iter_candidate_passages(text.lower()))
            for template_index, score in self.similarities(passage).items()
            if score >= self.min_similarity
        )
        return min(
            matches,
            key=lambda match: (match[0] == ALL_RIGHTS_RESERVED, -match[1], match[0]),
            default=(None, None),
        )

    def _unit_vector(self, counts: Counter) -> dict:
        weights = {
            term: (1 + math.log(n)) * self._rarity.get(term, self._unseen_rarity)
            for term, n in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def detect_license(matcher: LicenseMatcher, text: str | Column = "text") -> Column:
    """Return a struct of the ``license`` declared anywhere in the text and its ``similarity``, both null if no match."""
    return per_text(
        lambda texts: list(map(matcher.best_match, texts)),
        "license string, similarity double",
        text,
    )


def scan_licenses(files: DataFrame, matcher: LicenseMatcher | None = None) -> DataFrame:
    """Return ``doc_id``, ``repository``, ``path``, ``license``, ``similarity``, ``origin`` and ``declared_in`` per row.

    The origin is ``header`` or ``license_file`` if the file's own ``text`` declares the license, ``inherited`` if it
    comes from a license file in the nearest enclosing directory, and ``none`` otherwise. If a directory has several
    license files, the highest similarity is used, with ties broken by path. An unrecognised license file shadows those
    in parent directories, so files in its directory inherit a null license.

    Null and empty texts declare no license. Files with a null path do not inherit one, and null is treated as a
    separate repository. Duplicate rows are preserved, and other columns are ignored.
    """
    path_parts = F.expr("filter(split(path, '/'), step -> step NOT IN ('', '.'))")
    scanned = materialize(
        files.select(
            "doc_id",
            *named(repository="string(repository)", path="string(path)"),
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
                "folders"
            ),
            F.try_element_at(path_parts, F.lit(-1))
            .rlike(LICENSE_FILE_PATTERN)
            .alias("is_license_file"),
            detect_license(matcher or LicenseMatcher()).alias("own"),
        ),
        "licenses",
    )
    keyed = scanned.select(
        "*",
        *named(directory=f"IF(path IS NULL, NULL, {_directory_key_sql('folders')})"),
    )
    joined = HotKeys("directory", keyed).lookup(
        keyed, "doc_id, path", _find_nearest_license_files(keyed)
    )
    has_own_license = "own.license IS NOT NULL"
    return joined.select(
        "doc_id",
        "repository",
        "path",
        *named(
            license=f"IF({has_own_license}, own.license, nearest.license)",
            similarity=f"IF({has_own_license}, own.similarity, nearest.similarity)",
            origin=f"""CASE WHEN {has_own_license} THEN IF(is_license_file, 'license_file', 'header')
                            WHEN nearest IS NOT NULL THEN 'inherited' ELSE 'none' END""",
            declared_in=f"IF({has_own_license}, path, nearest.path)",
        ),
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Find the license file that applies to each directory. The ancestor join runs per directory, not per file."""
    best_sql = "min(struct(coalesce(-own.similarity, 0) AS doubt, path, own.license, own.similarity))"
    declarations = (
        files.filter("is_license_file")
        .groupBy(*named(ancestor="directory"))
        .agg(*named(declaration=best_sql))
    )
    ancestors = (
        files.filter("directory IS NOT NULL")
        .select("directory", "repository", "folders")
        .distinct()
        .select("*", *named(depth="explode(sequence(0, size(folders)))"))
        .select(
            "directory",
            "depth",
            *named(ancestor=_directory_key_sql("slice(folders, 1, depth)")),
        )
    )
    matched = HotKeys("ancestor", ancestors).lookup(
        ancestors, "directory", declarations, "inner"
    )
    return matched.groupBy("directory").agg(
        *named(nearest="max_by(declaration, depth)")
    )


def _directory_key_sql(folders_sql: str) -> str:
    """Return SQL for a directory's join key. The length prefix avoids collisions if a repository name has a slash."""
    return (
        f"concat_ws('/', coalesce(length(repository), -1), repository, {folders_sql})"
    )


def _count_terms(passage: bytes) -> Counter:
    words = _WORD.findall(passage.replace(b"licenc", b"licens"))
    return Counter([*words, *zip(words, words[1:])])


def _iter_candidate_passages(
    text: bytes,
    separators: tuple[re.Pattern, ...] = (_PARAGRAPH_BREAK, _SENTENCE_BREAK),
) -> Iterator[bytes]:
    """Yield the full text, its paragraphs, and their lines and sentences, skipping any without a license keyword."""
    if any(keyword in text for keyword in LICENSE_KEYWORDS):
        yield text
        for part in separators[0].split(text) if separators else ():
            yield from _iter_candidate_passages(part, separators[1:])
