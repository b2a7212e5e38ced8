"""License text templates used by the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license name or notice to match in documents.

    A span matches if it is within the allowed word-level edit distance of ``text`` and contains the exact phrase
    ``required``. ``min_similarity`` is one minus the allowed edits per template word. Case and punctuation are ignored.
    """

    label: str
    text: str
    min_similarity: float = 1.0
    required: str = ""


# The names of the three most common license families.
BASE_NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Other license names, short identifiers and rights statements.
OTHER_NAME_TEMPLATES = (
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("isc", "ISC License"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# Standard grants and file headers of public licenses, which often appear rewrapped or slightly reworded.
_GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the {} as published by
    the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GRANTS = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
}
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at"""

NOTICE_TEMPLATES = (
    *(LicenseTemplate(label, text, 0.8) for label, text in _GRANTS.items()),
    *(
        LicenseTemplate(label, _GNU_GRANT.format(name), 0.8, name)
        for label, name in _GNU_NAMES.items()
    ),
    LicenseTemplate("apache", _APACHE_HEADER, 0.8, "Apache"),
)

TEMPLATES = (*BASE_NAME_TEMPLATES, *OTHER_NAME_TEMPLATES, *NOTICE_TEMPLATES)
