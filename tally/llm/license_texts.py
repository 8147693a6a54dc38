"""Wording of common open licences: the notices that projects put above their files,
the short permissive licences in full, and one-line statements."""

#: Licence name to the notices and texts it is known by. Names follow the SPDX list.
NOTICES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution. THIS SOFTWARE IS PROVIDED",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ],
    "LGPL-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "Dedicated to the public domain under CC0 1.0 Universal."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0",
    ],
}

#: Names that short statements use, beside the name in the SPDX list.
SHORT_NAMES: dict[str, list[str]] = {
    "MIT": [],
    "Apache-2.0": ["Apache 2", "Apache License 2.0"],
    "BSD-2-Clause": ["2-clause BSD"],
    "BSD-3-Clause": ["3-clause BSD"],
    "ISC": [],
    "GPL-2.0": ["GPLv2", "GPL v2", "GNU GPL 2", "GNU GPL version 2", "GPL version 2"],
    "GPL-3.0": ["GPLv3", "GPL v3", "GNU GPL 3", "GNU GPL version 3", "GPL version 3"],
    "LGPL-3.0": ["LGPLv3", "LGPL v3", "GNU LGPL version 3", "LGPL version 3"],
    "AGPL-3.0": ["AGPLv3", "AGPL v3", "GNU AGPL version 3", "AGPL version 3"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "Unlicense": [],
    "CC0-1.0": [],
    "CC-BY-4.0": [],
    "CC-BY-SA-4.0": [],
    "CC-BY-NC-4.0": [],
    "CC-BY-ND-4.0": [],
    "BSL-1.0": ["Boost Software License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
}


def statements(name: str) -> list[str]:
    """Short statements that put a work under a licence."""
    found = [f"SPDX-License-Identifier: {name}"]
    for n in (name, *SHORT_NAMES[name]):
        # GPL can mean nothing else, so it needs no word for licence behind it.
        called = n if "GPL" in n or "License" in n else f"{n} license"
        found += [f"License: {n}", f"under the {called}", f"under the terms of the {called}"]
    return found


#: Licence name to all its wordings.
TEMPLATES: dict[str, list[str]] = {name: [*texts, *statements(name)] for name, texts in NOTICES.items()}

#: Words that tell licences apart: a text that differs from a template in one of them, or
#: in a number, is under another licence.
TELLING = frozenset(
    "mit apache bsd isc gnu gpl lgpl agpl lesser affero general mozilla mpl cc cc0 by sa nc nd sharealike noncommercial "
    "noderivatives attribution creative commons public domain neither endorse clause not boost eclipse".split()
)
