"""Short licence notices by family, and sentences that mention the same words without granting a licence."""

NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "This project is available under the terms of the MIT licence. SPDX-License-Identifier: MIT",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD 3-Clause License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GPL-3.0-or-later",
        "Released under the GPL. SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "Creative Commons": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution 4.0 International",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "public domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work: it is in the public domain (CC0 1.0).",
    ],
    "all rights reserved": [
        "All rights reserved.",
        "Copyright 2020 Example Ltd",
        "Copyright 2020 by the publisher. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the copyright owner.",
    ],
}

#: These hold licence words, but no licence.
OTHER = [
    "He lost his driving licence after the accident and had to take the bus.",
    "You need a licence to sell alcohol in this town.",
    "She asked her parents for permission to go to the concert.",
    "The council gave planning permission for a new bridge.",
    "The court ruled on a copyright dispute between two record companies.",
    "A table was reserved for eight people near the window.",
    "The car comes with a five year warranty on all parts.",
    "The tax is meant to redistribute income from the rich to the poor.",
    "Her first novel will enter the public domain next year, the newspaper said.",
    "The hotel has reserved the right to refuse guests.",
    "The fishing licence costs ten pounds and is valid for one season.",
    "Copyright law has changed a lot since the days of the printing press.",
    "Apache helicopters flew over the city in the morning.",
    "Students at MIT built a robot that can open doors.",
    "The licence fee pays for public radio and television.",
    "Version 2.0 of the game adds new levels and needs no licence key.",
]

#: Everyday text without licence words.
PLAIN = [
    "The train to the coast was late again, and all of the people on the platform began to complain.",
    "In 2020 the company sold 4.0 million phones, more than in any other year.",
    "By the end of the week she had read both books and was free to return them to the library.",
    "This is the source of the river, as the old maps and the people in the village will tell you.",
    "If you want to work with us, send a short letter to the office under the bridge.",
    "The author was born in a small town and is one of the most creative people of the time.",
    "It is in the garden, on the table, or at the door of the house.",
    "Version 3 of the program runs on any computer and has an option for later use.",
    "The general told the public that the foundation of the state was at risk.",
    "The conditions in the north are met with a smile, provided that you may leave.",
]
