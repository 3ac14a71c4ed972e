"""Default license names and standard notices for the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a license. Matching ignores case and punctuation."""

    label: str
    text: str


# Names of the most common license families.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Additional license names, SPDX identifiers and terms.
OTHER_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("agpl", "SPDX-License-Identifier: AGPL"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("artistic", "Artistic License 1.0"),
    LicenseTemplate("artistic", "Artistic License 2.0"),
    LicenseTemplate("artistic", "SPDX-License-Identifier: Artistic"),
    LicenseTemplate("boost", "Boost Software License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("bsd-2-clause", "BSD-2-Clause"),
    LicenseTemplate("bsd-3-clause", "BSD-3-Clause"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("cddl", "Common Development and Distribution License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("eupl", "European Union Public Licence"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("isc", "ISC License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("lgpl", "GNU Library General Public License"),
    LicenseTemplate("lgpl", "SPDX-License-Identifier: LGPL"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {0} as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version. This program is distributed in the hope that it will be useful, but
    WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
    PARTICULAR PURPOSE. See the {0} for more details.
"""
_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""

# Notices and grants that the licenses require users to reproduce.
NOTICES = (
    LicenseTemplate("agpl", _GNU_NOTICE.format("GNU Affero General Public License")),
    LicenseTemplate("gpl", _GNU_NOTICE.format("GNU General Public License")),
    LicenseTemplate("lgpl", _GNU_NOTICE.format("GNU Lesser General Public License")),
    LicenseTemplate("lgpl", _GNU_NOTICE.format("GNU Library General Public License")),
    LicenseTemplate("bsd-2-clause", _BSD_TERMS),
    LicenseTemplate("bsd-3-clause", _BSD_TERMS + _BSD_THIRD_CLAUSE),
    LicenseTemplate(
        "apache",
        """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.
        """,
    ),
    LicenseTemplate(
        "artistic",
        """
        The intent of this document is to state the conditions under which a Package may be copied,
        such that the Copyright Holder maintains some semblance of artistic control over the
        development of the package, while giving the users of the package the right to use and
        distribute the Package in a more-or-less customary fashion, plus the right to make
        reasonable modifications.
        """,
    ),
    LicenseTemplate(
        "boost",
        """
        Permission is hereby granted, free of charge, to any person or organization obtaining a
        copy of the software and accompanying documentation covered by this license (the
        "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and
        to prepare derivative works of the Software, and to permit third-parties to whom the
        Software is furnished to do so, all subject to the following:
        """,
    ),
    LicenseTemplate(
        "gfdl",
        """
        Permission is granted to copy, distribute and/or modify this document under the terms of
        the GNU Free Documentation License, Version 1.3 or any later version published by the Free
        Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover
        Texts.
        """,
    ),
    LicenseTemplate(
        "isc",
        """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        """,
    ),
    LicenseTemplate(
        "mit",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.
        """,
    ),
    LicenseTemplate(
        "mpl",
        """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.
        """,
    ),
    LicenseTemplate(
        "unlicense",
        """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.
        """,
    ),
    LicenseTemplate(
        "zlib",
        """
        This software is provided 'as-is', without any express or implied warranty. In no event
        will the authors be held liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following
        restrictions:
        """,
    ),
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + NOTICES
