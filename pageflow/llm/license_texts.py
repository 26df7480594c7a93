"""Texts that mark a work as licensed: customary notices, and the standard texts they refer to."""


def gnu_notices(name: str, version: str) -> list[str]:
    """The customary notices of a GNU licence, with and without leave to use later versions."""
    program = f"""This program is free software: you can redistribute it and/or modify it under the
        terms of the {name}"""
    return [
        f"This work is licensed under the {name}, version {version}.",
        f"""{program} as published by the Free Software Foundation, either version {version} of the
        License, or (at your option) any later version.""",
        f"{program} version {version} as published by the Free Software Foundation.",
    ]


NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ],
    "BSD": [
        "Licensed under the BSD License.",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
    ],
    "GPL-2.0": gnu_notices("GNU General Public License", "2"),
    "GPL-3.0": gnu_notices("GNU General Public License", "3"),
    "AGPL-3.0": gnu_notices("GNU Affero General Public License", "3"),
    "LGPL-2.0": gnu_notices("GNU Library General Public License", "2"),
    "LGPL-2.1": gnu_notices("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": gnu_notices("GNU Lesser General Public License", "3"),
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        """This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International
        License.""",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0
        International License.""",
    ],
}
