"""Built-in catalog of license texts and one-line notices, keyed by SPDX identifier."""

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common names used for software licenses in notices.
_LICENSE_NAMES = {
    "MIT": ("MIT",),
    "ISC": ("ISC",),
    "BSD-2-Clause": ("BSD 2-Clause", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "New BSD"),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
}
# Versioned licenses, as family -> (long name, versions).
_LICENSE_FAMILIES = {
    "Apache": ("Apache License", ("2.0",)),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
    "CC-BY": ("Creative Commons Attribution", ("3.0", "4.0")),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ("3.0", "4.0")),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("3.0", "4.0"),
    ),
}
# Notices follow the template "<subject> <verb> <article> <license name> <suffix>".
_SUBJECTS = ("", "This work is", "This software is", "This project is", "Text is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a")
_SUFFIXES = ("", "License", "International License")
# Text after this marker only explains how to apply the license and is often omitted from copies.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def catalog() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every known variant of a license text or notice."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for path in (files(__package__) / "license_texts").iterdir():
        license_id = path.name.removesuffix(".txt")
        text = path.read_text("utf-8")
        title, _, body = text.partition("\n")
        headings = "", title, f"The {title} ({license_id})"
        bulleted_body = re.sub(r"(?m)^\d\.", "*", body)
        for variant in product(headings, dict.fromkeys([body, bulleted_body])):
            yield license_id, "\n".join(variant)
    for path in (files(__package__) / "long_license_texts").iterdir():
        license_id = path.name.removesuffix(".txt")
        text = path.read_text("utf-8")
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        for variant in dict.fromkeys([text, terms + end_marker, terms]):
            yield license_id, variant
    for license_id, names in _all_license_names().items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for words in product(_SUBJECTS, _VERBS, _ARTICLES, names, _SUFFIXES):
            yield license_id, " ".join(words)


def _all_license_names() -> dict[str, tuple[str, ...]]:
    names = dict(_LICENSE_NAMES)
    for family, (long_name, versions) in _LICENSE_FAMILIES.items():
        for version in versions:
            version_variants = dict.fromkeys([version, version.removesuffix(".0")])
            version_prefixes = (
                ("",) if family.startswith("CC") else ("", "v", "version")
            )
            name_variants = product(
                (family, long_name), version_prefixes, version_variants
            )
            names[f"{family}-{version}"] = tuple(map(" ".join, name_variants))
    return names
