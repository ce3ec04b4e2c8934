from adlens.__main__ import available, main


def test_list_names_every_query(capsys):
    main(["--list"])
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert listed == sorted(available())
    assert {"ingest_raw_log", "unified_profiles", "stream_echo", "region_funnel_strict"} <= set(listed)
    assert all(available()[n].__doc__ for n in listed)
