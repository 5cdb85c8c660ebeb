"""A sequential, character-by-character CSV post parser used to check the Spark parser."""

from __future__ import annotations


def parse_file(lines: list[tuple[int, str]]):
    """Parse one file's ``(line_no, line)`` pairs in order.

    Returns accepted ``(line_no, location, post)`` and rejected
    ``(line_no, lines, reason)`` records.
    """
    records, rejects = [], []
    i, n = 0, len(lines)
    while i < n:
        line_no, text = lines[i]
        if text == "" or (line_no == 1 and text == "location,post"):
            i += 1
            continue
        used, buf, pos = 1, text, 0
        fields, cur, reason, state = [], "", None, "start"
        while True:
            if pos >= len(buf):
                if state == "quoted":
                    if i + used < n:
                        buf += "\n" + lines[i + used][1]
                        used += 1
                        continue
                    reason = "open_quote"
                    break
                fields.append(cur)
                break
            c = buf[pos]
            if state == "start":
                state = "quoted" if c == '"' else "plain"
                pos += 1 if c == '"' else 0
            elif state == "plain":
                if c == ",":
                    fields.append(cur)
                    cur, state = "", "start"
                else:
                    cur += c
                pos += 1
            elif state == "quoted":
                if c == '"' and buf[pos + 1:pos + 2] == '"':
                    cur += '"'
                    pos += 2
                    continue
                if c == '"':
                    state = "closed"
                else:
                    cur += c
                pos += 1
            else:
                if c != ",":
                    reason = "bad_quote"
                    break
                fields.append(cur)
                cur, state = "", "start"
                pos += 1
        if reason is None and len(fields) < 2:
            reason = "too_few_fields"
        if reason:
            rejects.append((line_no, used, reason))
        else:
            records.append((line_no, fields[0], fields[1]))
        i += used
    return records, rejects
