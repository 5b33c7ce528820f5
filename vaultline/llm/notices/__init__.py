"""Wordings of licence notices by SPDX identifier: statements, file headers and full texts.

Full texts are files of this folder.  A notice must not lack words between asterisks.
"""

from __future__ import annotations

import pkgutil

FULL_TEXTS = ["0BSD", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0",
              "MIT", "MPL-2.0", "Unlicense"]

STATEMENTS = [
    ("Apache-2.0", "Licensed under the *Apache* License, Version 2.0."),
    ("Apache-2.0", "*or* the *Apache* License, Version 2.0"),
    ("Apache-2.0", "*and* the *Apache* License, Version 2.0"),
    ("Apache-2.0", "Licensed under either of *Apache* License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-3-Clause", "Use of this source code is governed by a *BSD*-style license that can be found in the LICENSE file."),
    ("CC0-1.0", "This work is released into the public domain under *CC0* 1.0."),
    ("MIT", "Released under the *MIT* License."),
    ("MIT", "*or* the *MIT* *License*"),
    ("MIT", "*and* the *MIT* *License*"),
    ("MIT", "Use of this source code is governed by an *MIT*-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]

APACHE_HEADER = """Licensed under the *Apache* License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""

CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]

GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

GNU_WARRANTY = """This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.
You should have received a copy of the GNU {kind} Public License along with this {work}. If not, see
<https://www.gnu.org/licenses/>."""

# The section in which the Affero licence differs from the general one.
AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision
of this License, if you modify the Program, your modified version must prominently offer all users interacting with it
remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding
Source of your version by providing access to the Corresponding Source from a network server at no charge, through some
standard or customary means of facilitating copying of software.
"""


def full_text(name: str) -> str:
    return pkgutil.get_data(__name__, f"{name}.txt").decode()


def standard_notices() -> list[tuple[str, str]]:
    """Licence and wording of every notice known here."""
    found = [*STATEMENTS, ("Apache-2.0", APACHE_HEADER), *((name, full_text(name)) for name in FULL_TEXTS)]
    for short, long in CREATIVE_COMMONS.items():
        marked = " ".join(f"*{part}*" for part in short.split("-"))
        found += [(f"CC-{short}-4.0", f"Licensed under CC {marked} 4.0."),
                  (f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {long} 4.0 International License.")]
    for name, kind, version in GNU:
        work = "program" if kind != "Lesser General" else "library"
        grant, warranty = (x.format(work=work, kind=kind, version=version) for x in (GNU_GRANT, GNU_WARRANTY))
        found += [(name, f"This work is licensed under the GNU {kind} Public License, version {version}."),
                  (name, grant), (name, f"{grant} {warranty}")]
    general = full_text("GPL-3.0")
    start, end = general.index("  13. Use with"), general.index("  14. Revised")
    affero = [part.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
              for part in (general[:start], general[end:])]
    return [*found, ("AGPL-3.0", AFFERO_SECTION.join(affero))]
