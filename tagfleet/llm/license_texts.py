"""Licence notices and texts that the licence scan looks for.

Whole licence texts lie in ``license_files``, one file per licence. A name ending in
``notice`` marks words that only refer to a licence or give a part of it.
"""

from importlib.resources import files

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_APACHE_GRANT = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_APACHE_WARRANTY = (
    'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
    "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License."
)

# Name, kind and version of the GNU licences.
_GNU = [
    ("GPL", "General Public License", "1"),
    ("GPL", "General Public License", "2"),
    ("GPL", "General Public License", "3"),
    ("LGPL", "Library General Public License", "2"),
    ("LGPL", "Lesser General Public License", "2.1"),
    ("LGPL", "Lesser General Public License", "3"),
    ("AGPL", "Affero General Public License", "3"),
]


def _gnu_notices() -> dict[str, str]:
    found = {}
    for short, kind, version in _GNU:
        name = f"{short}-{version if '.' in version else version + '.0'} notice"
        terms = f"under the terms of the GNU {kind}"
        start = f"This {'library' if short == 'LGPL' else 'program'} is free software: you can redistribute it and/or modify it {terms}"
        later = f"{start} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
        only = f"{start} version {version} as published by the Free Software Foundation."
        warranty = (
            " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
            f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} for more details."
        )
        copy = f" You should have received a copy of the GNU {kind} along with this program. If not, see https://www.gnu.org/licenses/."
        forms = [f"This work is licensed under the GNU {kind}, version {version}.", later, later + warranty, later + warranty + copy, only, only + warranty, only + warranty + copy]
        found |= {name + (f" {n}" if n > 1 else ""): form for n, form in enumerate(forms, 1)}
    return found


def _creative_commons_notices() -> dict[str, str]:
    long = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    where = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
    found = {}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        for version, place in where.items():
            name = f"CC-{kind}-{version} notice"
            found[name] = f"Licensed under CC {kind} {version}."
            found[f"{name} 2"] = f"This work is licensed under a Creative Commons {'-'.join(long[k] for k in kind.split('-'))} {version} {place} License."
    return found


def _whole_texts() -> dict[str, str]:
    folder = files(__package__) / "license_files"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}


def _conditions(text: str) -> str:
    """A licence text up to its disclaimer."""
    return text[: text.index("THE SOFTWARE IS PROVIDED" if "THE SOFTWARE IS PROVIDED" in text else "THIS SOFTWARE IS PROVIDED")]


LICENSES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
    "this permission notice shall be included in all copies or substantial portions of the Software. " + _AS_IS,
    "MIT notice": "Released under the MIT License.",
    "MIT notice 2": "Licensed under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 notice 2": f"{_APACHE_GRANT}. {_APACHE_WARRANTY}",
    "Apache-2.0 notice 3": f"{_APACHE_GRANT}.",
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "CC0-1.0 notice": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "BSL-1.0 notice": "Distributed under the Boost Software License, Version 1.0.",
    **_gnu_notices(),
    **_creative_commons_notices(),
    **_whole_texts(),
}
LICENSES |= {f"{name} notice": _conditions(LICENSES[name]) for name in ("ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause")}
