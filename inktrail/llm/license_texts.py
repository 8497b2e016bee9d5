"""License scan templates: the names and standard notices of common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies the license ``label``. ``exact`` requires a word-for-word match."""

    label: str
    text: str
    exact: bool = False


BASE_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License", exact=True),
    LicenseTemplate("apache", "Apache License", exact=True),
    LicenseTemplate("cc-by", "CC BY", exact=True),
    LicenseTemplate("mit", "MIT License", exact=True),
)

EXTRA_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", exact=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", exact=True),
    LicenseTemplate("bsd", "BSD License", exact=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", exact=True),
    LicenseTemplate(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", exact=True
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    LicenseTemplate("cc0", "CC0 1.0", exact=True),
    LicenseTemplate("gfdl", "GNU Free Documentation License", exact=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", exact=True),
    LicenseTemplate("mpl", "Mozilla Public License", exact=True),
)

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version 3 of the License, or (at
    your option) any later version. This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
    PARTICULAR PURPOSE. See the {name} for more details.
"""

# The standard permission grant or file header specified by each license.
NOTICES = (
    LicenseTemplate(
        "agpl", _GNU_NOTICE.format(name="GNU Affero General Public License")
    ),
    LicenseTemplate(
        "apache",
        """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        """,
    ),
    LicenseTemplate(
        "bsd",
        """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.
        """,
    ),
    LicenseTemplate("gpl", _GNU_NOTICE.format(name="GNU General Public License")),
    LicenseTemplate(
        "isc",
        """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        """,
    ),
    LicenseTemplate(
        "lgpl", _GNU_NOTICE.format(name="GNU Lesser General Public License")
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
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.
        """,
    ),
)

TEMPLATES = BASE_NAMES + EXTRA_NAMES + NOTICES
