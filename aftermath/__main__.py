from aftermath.cli import main

raise SystemExit(main())
