"""Passages of public licences and their notices, and their common names."""

#: Label and phrase; naming one of these licences is enough.
NAMED = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Label and names that are no part of longer ones.
SHORT_NAMES = [
    ("mit", "License-Identifier: MIT"), ("mit", "License: MIT"),
    ("apache", "License-Identifier: Apache-2.0"), ("apache", "License: Apache-2.0"), ("apache", "licensed under Apache 2.0"),
    ("bsd", "BSD license"), ("bsd", "BSD-2-Clause"), ("bsd", "BSD-3-Clause"),
    ("isc", "ISC license"), ("isc", "License-Identifier: ISC"), ("isc", "License: ISC"),
    ("zlib", "zlib license"), ("zlib", "License-Identifier: Zlib"),
    ("gpl", "GNU GPL"), ("gpl", "GPL-2.0"), ("gpl", "GPL-3.0"), ("gpl", "GPL v2"), ("gpl", "GPL v3"), ("gpl", "GPLv2"), ("gpl", "GPLv3"),
    ("lgpl", "GNU LGPL"), ("lgpl", "LGPL-2.0"), ("lgpl", "LGPL-2.1"), ("lgpl", "LGPL-3.0"), ("lgpl", "LGPLv2"), ("lgpl", "LGPLv3"),
    ("lgpl", "Lesser General Public License"),
    ("agpl", "GNU AGPL"), ("agpl", "AGPL-3.0"), ("agpl", "AGPLv3"), ("agpl", "Affero General Public License"),
    ("mpl", "Mozilla Public License"), ("mpl", "MPL-1.1"), ("mpl", "MPL-2.0"),
    ("epl", "Eclipse Public License"), ("epl", "EPL-1.0"), ("epl", "EPL-2.0"),
    ("boost", "Boost Software License"), ("boost", "BSL-1.0"),
    ("unlicense", "License-Identifier: Unlicense"), ("unlicense", "License: Unlicense"),
    ("cc0", "CC0 1.0"), ("cc0", "Creative Commons Zero"),
    ("cc-by", "CC BY 1.0"), ("cc-by", "CC BY 2.0"), ("cc-by", "CC BY 2.5"), ("cc-by", "CC BY 3.0"), ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution License"), ("cc-by", "Creative Commons Attribution 2.0"), ("cc-by", "Creative Commons Attribution 2.5"),
    ("cc-by", "Creative Commons Attribution 3.0"), ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-sa", "CC BY-SA"), ("cc-by-sa", "Creative Commons Attribution-ShareAlike"), ("cc-by-sa", "Creative Commons Attribution-Share Alike"),
    ("cc-by-nd", "CC BY-ND"), ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"), ("cc-by-nd", "Creative Commons Attribution-NoDerivs"),
    ("cc-by-nc", "CC BY-NC"), ("cc-by-nc", "Creative Commons Attribution-NonCommercial"), ("cc-by-nc", "Creative Commons Attribution-Non-Commercial"),
]

#: Label, key phrase that must stand there word for word, and the passage that holds it.
PASSAGES = [
    ("mit", "Permission is hereby granted, free of charge",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "to deal in the Software without restriction",
     "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("bsd", "Redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Redistributions in binary form must reproduce",
     "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
     "disclaimer in the documentation and/or other materials provided with the distribution"),
    ("isc", "Permission to use, copy, modify, and",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "Permission is granted to anyone to use this software",
     "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
     "and redistribute it freely, subject to the following restrictions"),
    ("zlib", "The origin of this software must not be misrepresented",
     "The origin of this software must not be misrepresented; you must not claim that you wrote the original software"),
    ("apache", "Licensed under the Apache License",
     'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License'),
    ("apache", "See the License for the specific language",
     'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express '
     "or implied. See the License for the specific language governing permissions and limitations under the License"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General",
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
     "as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser",
     "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free "
     "Software Foundation"),
    ("agpl", "under the terms of the GNU Affero",
     "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free "
     "Software Foundation"),
    ("mpl", "subject to the terms of the Mozilla",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl", "made available under the terms of the Eclipse",
     "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization",
     "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
     "documentation covered by this license"),
    ("unlicense", "free and unencumbered software",
     "This is free and unencumbered software released into the public domain"),
    ("unlicense", "Anyone is free to copy, modify, publish",
     "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
     "compiled binary, for any purpose, commercial or non-commercial, and by any means"),
    ("cc0", "has waived all copyright and related",
     "has waived all copyright and related or neighboring rights to this work"),
]
