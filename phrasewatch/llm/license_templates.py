"""Phrases and notice templates used by the license scan to identify licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A license label and the text that identifies it."""

    label: str
    text: str


# License names, matched as exact word sequences anywhere in a document.
PHRASES = (
    LicenseNotice("mit", "mit license"),
    LicenseNotice("apache", "apache license"),
    LicenseNotice("gpl", "general public license"),
)

# Standard one-line notices and opening sentences of public licenses, fuzzy-matched by token containment.
TEMPLATES = (
    LicenseNotice("agpl", "under the terms of the GNU Affero General Public License"),
    LicenseNotice("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseNotice(
        "apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseNotice("apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseNotice("bsd", "SPDX-License-Identifier: BSD"),
    LicenseNotice("cc-by", "CC BY 4.0"),
    LicenseNotice("cc-by", "Creative Commons Attribution 4.0"),
    LicenseNotice("cc-by-nc", "CC BY-NC 4.0"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by-sa", "CC BY-SA 4.0"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("cc0", "CC0 1.0 Universal"),
    LicenseNotice("gpl", "This work is licensed under the GNU General Public License"),
    LicenseNotice("gpl", "under the terms of the GNU General Public License"),
    LicenseNotice("gpl", "SPDX-License-Identifier: GPL"),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseNotice("lgpl", "under the terms of the GNU Lesser General Public License"),
    LicenseNotice("mit", "under the MIT License"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseNotice("mit", "SPDX-License-Identifier: MIT"),
    LicenseNotice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseNotice("rights-reserved", "All rights reserved"),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
