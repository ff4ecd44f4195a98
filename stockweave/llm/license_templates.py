"""Default phrases and templates for the license scan."""

# Maps license names, matched as consecutive words, to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard notices and opening sentences of common public licenses, keyed by label.
TEMPLATES = {
    "agpl": ("GNU Affero General Public License",),
    "all-rights-reserved": ("All rights reserved",),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License "
        'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express '
        "or implied.",
    ),
    "boost": ("Distributed under the Boost Software License, Version 1.0",),
    "bsd": (
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    "cc-by": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
    ),
    "cc0": ("CC0 1.0 Universal",),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse "
        "Public License",
    ),
    "gfdl": ("GNU Free Documentation License",),
    "gpl": (
        "GNU General Public License",
        "SPDX-License-Identifier: GPL",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL",
    ),
    "mit": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely",
    ),
}
