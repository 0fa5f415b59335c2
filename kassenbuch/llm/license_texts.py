"""License phrases and notices that the license scan knows, by label."""

# Short statements that name a license.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# What follows "Creative Commons Attribution" in the names of these licenses.
CREATIVE_COMMONS = (
    *(("cc-by", version) for version in ("4 0", "3 0", "2 5", "2 0", "1 0")),
    *(("cc-by-sa", name) for name in ("sharealike", "share alike")),
    *(("cc-by-nd", name) for name in ("noderivatives", "noderivs", "no derivatives", "no derivative works")),
    *(("cc-by-nc", name) for name in ("noncommercial", "non commercial")),
    *(("cc-by-nc-sa", name) for name in ("noncommercial sharealike", "noncommercial share alike", "non commercial share alike")),
    *(
        ("cc-by-nc-nd", name)
        for name in ("noncommercial noderivatives", "noncommercial noderivs", "noncommercial no derivative works")
    ),
)

# Other statements of one line, as pairs of label and words that must all stand in order.
STATEMENTS = (
    *((label, f"creative commons attribution {name}") for label, name in CREATIVE_COMMONS),
    ("cc-by", "cc by 4 0"),
    ("cc-by", "cc by 3 0"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-nc-sa", "cc by nc sa"),
    ("cc-by-nc-nd", "cc by nc nd"),
    ("gpl", "gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("gpl", "gnu gpl version"),
    ("gpl", "gnu gpl v2"),
    ("gpl", "gnu gpl v3"),
    ("gpl", "under the gpl"),
    ("gpl", "under the gplv2"),
    ("gpl", "under the gplv3"),
    ("gpl", "under the gnu gpl"),
    ("mit", "the mit license"),
    ("apache-2", "apache license 2 0"),
    ("bsd", "under the bsd license"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("bsd", "2 clause bsd"),
    ("bsd", "3 clause bsd"),
    ("all-rights-reserved", "all rights reserved"),
)

# Standard notices, as projects put them into their files.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the \"Software\"), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software."
    ),
    "apache-2": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file"
        " except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to"
        " in writing, software distributed under the License is distributed on an \"AS IS\" BASIS,"
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License"
        " for the specific language governing permissions and limitations under the License."
    ),
    "bsd": (
        "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this"
        " list of conditions and the following disclaimer in the documentation and/or other"
        " materials provided with the distribution."
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version. This program is"
        " distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
        " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ),
    "lgpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version. This program is"
        " distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
        " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version. This program is"
        " distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
        " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ),
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International"
        " License."
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International"
        " License."
    ),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International"
        " License."
    ),
    "cc-by-nc-sa": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0"
        " International License."
    ),
    "cc-by-nc-nd": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"
        " International License."
    ),
    "all-rights-reserved": "All rights reserved. No part of this publication may be reproduced.",
}
