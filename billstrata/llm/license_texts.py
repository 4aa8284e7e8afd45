"""Built-in licence catalogue: full texts of short public licences, standard file headers and one-sentence notices.

Long licences such as the GPL are stored as digests of their full text.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies.\n"
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

# Licence texts and headers by SPDX id. Each also matches when prefixed with any of the licence's names as a title.
LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "AGPL-3.0-or-later": _GNU_GRANT.format(
        name="GNU Affero General Public License", version=3
    ),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0-or-later": _GNU_GRANT.format(name="GNU General Public License", version=2),
    "GPL-3.0-or-later": _GNU_GRANT.format(name="GNU General Public License", version=3),
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}
# Licence name aliases by SPDX id.
LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "AGPL-3.0-only": (
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("Simplified BSD License",),
    "BSD-3-Clause": ("New BSD License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0"),
    "GPL-2.0-only": (
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPL-2.0",
        "GPLv2",
    ),
    "GPL-3.0-only": (
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPL-3.0",
        "GPLv3",
    ),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    "LGPL-3.0-only": (
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ),
    "MIT": ("MIT License (MIT)",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
}
# SHA-256 of each long licence's canonical text, as computed by `license_digests`. A GNU licence text does not state
# whether later versions apply, so it maps to the more conservative "-only" id.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": "e0929963cae25d28421ba695a02eb9efb3f3a9574c784d3cffd80f86b9f89247",
    "Artistic-1.0-Perl": "849da581ebf5347dadefca7951fa708a621b14ce27f221c390c63a78433e4e9a",
    "CC0-1.0": "e3a4ffec6b02879883bac5d1111331ed8d331e89f6ba7f459aa6583478fd1730",
    "GFDL-1.2-only": "11b443626816c538e555b7fb60eaba9f2a83a9ecb67ad4a1663e07c118b8e550",
    "GFDL-1.3-only": "cc84a6c6a2b84e8cde0619ed37d987e1a9b39e53ddcaf34f4735e2138dfe6e4a",
    "GPL-1.0-only": "c306b3615801c36b1db5bea9ea7a151745b51407263b2ad066cec7e2dcf13f6b",
    "GPL-2.0-only": "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b",
    "GPL-3.0-only": "a6e6cd65d190dd3fb92b98315828091e2b0ad073fa1f58c614861c97c06ebbeb",
    "LGPL-2.0-only": "85255a6108bbc020151243d532ece099b608d5c1f321a5e4ca9b87e97847af3b",
    "LGPL-2.1-only": "87f8ab6fd440c07fd588054519a92b3cb8606cb300a7fe462213417c5fe1b44c",
    "LGPL-3.0-only": "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    "MPL-1.1": "c5e02b33dc7b2fee7a53d2b6e529621aadb490508834d343ba838500dbb80757",
    "MPL-2.0": "9a6bf2ec3c551bb85253cf37e16e1874ac8f85ae61aae38f66cd6af01d7f29e0",
}
# Digests of copies that end at "END OF TERMS AND CONDITIONS", omitting the appendix on how to apply the licence.
TERMS_DIGESTS = {
    "Apache-2.0": "684a675767c339db44e69d3369a039b3f375c333c699da6457e6149857e6f325",
    "GPL-1.0-only": "0460830f1601ab5f615dd93818221b48820590af661686bdf540c70fe3d696a4",
    "GPL-2.0-only": "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39",
    "GPL-3.0-only": "1b9f529af0c06eef36491c720510f2d7cbe4758198649b712578b6f13c493ba4",
    "LGPL-2.0-only": "b964e48e22cd7b0665cdb7e2bb9d7eef45ef22d40db01dafd133d64ae7227409",
    "LGPL-2.1-only": "228f69b824d2e627b3470677df6b29a757d8e25faedd638ee38b736258d6895e",
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Notices are generated from every combination of subject, verb and article, followed by a licence name.
_SUBJECTS = ("", "This work is", "This software is", "This project is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "a", "the", "the terms of the")


def build_license_catalogue(spark: SparkSession) -> DataFrame:
    """Build the catalogue with one row per text variant: its `license_id` and either its `text` or its `digest`."""
    rows = [(license_id, text, None) for license_id, text in iter_license_texts()]
    for digests in (FULL_TEXT_DIGESTS, TERMS_DIGESTS):
        rows += [
            (license_id, None, bytes.fromhex(digest))
            for license_id, digest in digests.items()
        ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["license_id", "text", "digest"])
    )


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield a `(license_id, text)` pair for every built-in text variant."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id in sorted(LICENSE_TEXTS.keys() | LICENSE_NAMES.keys()):
        names = (
            license_id,
            f"{license_id} License",
            *LICENSE_NAMES.get(license_id, ()),
        )
        prefixes = [
            f"{subject} {verb} {article}"
            for subject in _SUBJECTS
            for verb in _VERBS
            for article in _ARTICLES
        ]
        for prefix in ("SPDX-License-Identifier:", "License:", *prefixes):
            yield from ((license_id, f"{prefix} {name}") for name in names)
        if license_id in LICENSE_TEXTS:
            for title in ("", *names, *(f"The {name}" for name in names)):
                yield license_id, title + LICENSE_TEXTS[license_id]
