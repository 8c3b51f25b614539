"""Text templates for licence detection, by SPDX identifier.

Short licences and standard file headers are in `licence_texts`, as `<identifier>.txt`. Long licences
are in `licence_texts/whole`, and are also matched by their titles and headers alone. The GNU headers
differ only in name and version, and one-line notices are generated by combining a subject, a verb
and one of the licence's common names.
"""

import re
from itertools import product
from pathlib import Path
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed", "released", "distributed")

# Name, version and publication date.
_GNU_LICENCES = {
    "GPL-1.0": ("General Public License", "1", "February 1989"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": ("Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("Free Documentation License", "1.3", "3 November 2008"),
}

# The headers that the GNU licences ask authors to put in source files and in manuals.
_GNU_CODE_HEADER = """\
This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation; either version {version} of the License, or (at your option)
any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the GNU {name} for more details."""
_GNU_MANUAL_HEADER = """\
Permission is granted to copy, distribute and/or modify this document under the terms of the GNU {name},
Version {version} or any later version published by the Free Software Foundation;
with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts."""

# The only numbered section of AGPL-3.0 that differs from GPL-3.0, apart from the licence name.
_AFFERO_SECTION = """\
13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version supports
such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
copying of software. This Corresponding Source shall include the Corresponding Source for any work covered by
version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with
a work licensed under version 3 of the GNU General Public License into a single combined work, and to convey the
resulting work. The terms of this License will continue to apply to the part which is the covered work, but the
work with which it is combined will remain governed by version 3 of the GNU General Public License.
"""

# Title lines of the other long licences.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "Artistic-1.0-Perl": 'The "Artistic License" Preamble',
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# Start of the "how to apply" appendix. Copies often omit it, so the text without it is also a template.
_APPENDIX = re.compile(r"END OF TERMS AND CONDITIONS|ADDENDUM: How to use")

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
    "CC0-1.0": ("CC0 1.0",),
    **{
        spdx: (
            f"the GNU {title}, version {version}",
            f"the {spdx.split('-')[0]}v{version}",
        )
        for spdx, (title, version, _) in _GNU_LICENCES.items()
    },
    **{
        f"CC-{terms}-4.0": (
            f"CC {terms} 4.0",
            f"a Creative Commons {title} 4.0 International License",
        )
        for terms, title in _CREATIVE_COMMONS_TERMS.items()
    },
}


class Template(NamedTuple):
    """One text variant of a licence.

    Attributes:
        keyword: if set, a match must share a bigram containing this word. Generic text such as "This work is
            licensed under the" makes up most of many notices but does not identify a licence.
    """

    licence: str
    text: str
    keyword: str = ""


def read_templates(folder: str | Path) -> list[Template]:
    """Load a template from each `<identifier>.txt` in a local folder, such as the SPDX licence list texts."""
    files = sorted(Path(folder).glob("*.txt"))
    if not files:
        raise FileNotFoundError(f"{folder} holds no licence text")
    return [Template(path.stem, path.read_text(encoding="utf-8")) for path in files]


def standard_templates() -> list[Template]:
    """Return templates for common open licences and the "All rights reserved" notice."""
    folder = Path(__file__).parent / "licence_texts"
    full_texts = read_templates(folder / "whole")
    templates = read_templates(folder) + full_texts
    templates += [
        Template(t.licence, t.text[: m.start()])
        for t in full_texts
        if (m := _APPENDIX.search(t.text))
    ]
    templates += _build_gpl3_terms_templates(
        next(t.text for t in full_texts if t.licence == "GPL-3.0")
    )
    templates += [Template(licence, title) for licence, title in _TITLES.items()]
    templates += [
        Template(licence, text)
        for licence in _GNU_LICENCES
        for text in _build_gnu_notices(licence)
    ]
    for licence, names in _NAMES.items():
        templates.append(Template(licence, f"SPDX-License-Identifier: {licence}"))
        for subject, verb, name in product(_SUBJECTS, _VERBS, names):
            templates.append(
                Template(
                    licence, f"{subject} {verb} under {name}", _extract_keyword(name)
                )
            )
    return [*templates, Template(ALL_RIGHTS_RESERVED, "All rights reserved")]


def _build_gpl3_terms_templates(gpl_text: str) -> list[Template]:
    """Build templates for sections 0 to 17 of GPL-3.0 and AGPL-3.0. Both are needed to tell the two apart."""
    gpl_terms = gpl_text[
        gpl_text.index("0. Definitions.") : gpl_text.index("END OF TERMS")
    ]
    renamed = re.sub(r"GNU\s+General", "GNU Affero General", gpl_terms)
    agpl_terms = (
        renamed[: renamed.index("13. Use with")]
        + _AFFERO_SECTION
        + renamed[renamed.index("14. Revised") :]
    )
    return [Template("GPL-3.0", gpl_terms), Template("AGPL-3.0", agpl_terms)]


def _extract_keyword(name: str) -> str:
    return next(word for word in re.findall(r"\w+", name) if word not in ("a", "the"))


def _build_gnu_notices(licence: str) -> list[str]:
    name, version, date = _GNU_LICENCES[licence]
    header = _GNU_MANUAL_HEADER if licence.startswith("GFDL") else _GNU_CODE_HEADER
    headers = {
        header.format(work=work, name=name, version=version)
        for work in ("program", "library")
    }
    return [f"GNU {name} Version {version}, {date}", *sorted(headers)]
