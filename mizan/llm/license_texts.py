"""Licence notices to look for, by licence: grants and short notices of five words or more, without names and years."""

from __future__ import annotations

NOTICES: list[tuple[str, str]] = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included
in all copies or substantial portions of the Software."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied."""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("MPL-1.1", """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("EPL-1.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0
which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means."""),
    ("CC0-1.0", """To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this
software to the public domain worldwide. This software is distributed without any warranty."""),
    ("CC0-1.0", """To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related
or neighboring rights to this work."""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the
Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so"""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions: The origin of this software must not be misrepresented; you must
not claim that you wrote the original software."""),
]

_BSD = next(text for name, text in NOTICES if name == "BSD") + """ Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
NOTICES += [("BSD-2-Clause", _BSD), ("BSD-3-Clause", _BSD + """ Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written permission.""")]

for _name, _kind, _version in [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
                               ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]:
    _grant = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_kind} Public License"
    NOTICES += [
        (_name, f"{_grant} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."),
        (_name, f"{_grant} version {_version} as published by the Free Software Foundation."),
        (_name, f"This work is licensed under the GNU {_kind} Public License, version {_version}."),
        (_name, f"Licensed under the GNU {_kind} Public License v{_version}.")]

for _kind, _title in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _port in [("4.0", "International"), ("3.0", "Unported")]:
        NOTICES += [
            (f"CC-{_kind}-{_version}", f"Licensed under CC {_kind} {_version}."),
            (f"CC-{_kind}-{_version}", f"This work is licensed under a Creative Commons {_title} {_version} {_port} License.")]

for _name, _title in [("MIT", "MIT License"), ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("ISC", "ISC License"), ("Zlib", "zlib License"),
                      ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("MPL-2.0", "Mozilla Public License 2.0"),
                      ("EPL-2.0", "Eclipse Public License 2.0"), ("BSL-1.0", "Boost Software License, Version 1.0")]:
    NOTICES += [(_name, f"{_verb} under the {_title}.") for _verb in ("Licensed", "Released", "Distributed")]
