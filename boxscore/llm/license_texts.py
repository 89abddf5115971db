"""Notices by which texts and programs state their licence."""

_STATED = ["licensed under the {}", "released under the {}", "under the terms of the {}", "subject to the terms of the {}"]
#: Identifier, names and versions of licences that differ by version.  Without one, the identifier stands alone.
_VERSIONED = [
    ("GPL", ["GNU General Public License", "GNU GPL", "GPL"], ["1.0", "2.0", "3.0"]),
    ("LGPL", ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], ["2.0", "2.1", "3.0"]),
    ("AGPL", ["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    ("MPL", ["Mozilla Public License", "MPL"], ["1.1", "2.0"]),
    ("EPL", ["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    ("Apache", ["Apache License", "Apache Software License"], ["1.1", "2.0"]),
]
_PLAIN = [
    ("MIT", ["MIT License"]),
    ("ISC", ["ISC License"]),
    ("BSD", ["BSD License"]),
    ("BSD-2-Clause", ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"]),
    ("Zlib", ["zlib License"]),
    ("BSL-1.0", ["Boost Software License"]),
]
_CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
_GNU_NOTICES = [
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, version {version} of the License.",
    "you can redistribute it and/or modify it under the terms of the {name} version {version} as published by the Free Software Foundation.",
]


def _statements() -> list[tuple[str, str]]:
    """Short statements of every licence by its names and versions, and the longer GNU notices."""
    out = [(licence, stated.format(name)) for licence, names in _PLAIN for name in names for stated in _STATED]
    for family, names, versions in _VERSIONED:
        out += [(family, stated.format(name)) for name in names for stated in _STATED]
        for version in versions:
            licence, spelled = f"{family}-{version}", {version, version.removesuffix(".0")}
            for name in names:
                for v in sorted(spelled):
                    out += [(licence, stated.format(f"{name}{sign}{v}")) for stated in _STATED for sign in (" version ", " v", " v ", " ")]
                    out.append((licence, f"under version {v} of the {name}"))
                if name.startswith("GNU") and name.endswith("License"):
                    out += [(licence, notice.format(name=name, version=min(spelled, key=len))) for notice in _GNU_NOTICES]
    for kind, names in _CREATIVE_COMMONS.items():
        for version, reach in [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
            out += [(f"CC-{kind}-{version}", f"under {article} Creative Commons {name} {version} {reach}") for name in names for article in ("a", "the")]
            out += [(f"CC-{kind}-{version}", f"{verb} under CC {kind} {version}") for verb in ("licensed", "released")]
    return out


#: Licence identifier and the words of a notice that states it.
NOTICES = [
    *_statements(),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    # All BSD licences begin like this.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "Creative Commons Zero v1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"),
]
#: The BSD conditions are often numbered.
NOTICES += [
    (licence, text.replace("met: R", "met: 1. R").replace("disclaimer. R", "disclaimer. 2. R").replace("distribution. N", "distribution. 3. N"))
    for licence, text in NOTICES
    if "conditions are met: R" in text
]
_NAMES = sorted({name for name, _ in NOTICES})
#: Source files name their licence by its identifier; the name of a family, such as GPL, is none.
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in _NAMES if not any(other.startswith(f"{name}-") for other in _NAMES)]
NOTICES += [("MIT", "MIT License")]
