"""Words of six languages and names from programs, as examples of strings that are not random."""

STRINGS = """
ABI ACCEPTED ACCEPT_RETRY_DELAY ACTIONS AF_DECNET AF_INET6 AF_UNIX AGEN_RUNNING AIX AIX_ABI
ALERT_DESCRIPTION_ACCESS_DENIED ALERT_DESCRIPTION_CERTIFICATE_UNKNOWN ALERT_DESCRIPTION_CERTIFICATE_UNOBTAINABLE
ALERT_DESCRIPTION_INTERNAL_ERROR ALERT_DESCRIPTION_UNKNOWN_CA ALERT_DESCRIPTION_USER_CANCELLED ALL AMD64 APRIL
ASN1_TIME_print ATOMIC_GROUP ATOM_ENDS AT_BEGINNING_LINE AT_LOCALE AT_LOC_BOUNDARY AT_UNICODE AT_UNI_BOUNDARY
AUTHENTICATE AWAIT Aangeven Aankoppelen Abbruch Abfragen Ablauf Abortado Abortando Absatz Abschnittssuche
AbsolutePathError AbstractChildWatcher AbstractContextManager AbstractEventLoopPolicy AbstractSet Abweichungen Accesso
Accolade Activado Active Activering Actual Addendum Additionally AddressList AddrlistClass Admin Administratives
Adresse Affectation After Afterward Aggiornato Aggiunge Aggiungo Agrega Ahem Aide Ajout Aktionsname Aktualisiere
Aktualisierung Aktualisierungen Aktuelles Alarm Alcune Alcuni Algo Aliasing Alle Alles Allow Allowed Alphabetisches
Als Alte Altes Altrimenti Always America Analogo Anchored Ancillary Andernfalls Anders AndroidVer Anforderung Anfragen
Angegebene Anheften Anker Anmeldung Ann1 Ann3 Annule Another Antreffens Antwort Anulando Anwender Any Anything Anzahl
Anzeige Aplastar AppleEvents Application Applied Apply ApplyKeybings ApplyResult Arbeitsmodi
Arbeitsverzeichniskonfiguration Arbre Architecture Architektur Architekturinformation Architekturname Archivdateien
Archivdetailfeld Archivinhalt Archivo Archivs Archivteilenummer Archivteilnummern Are Argomenti Argument
ArgumentDescriptor Argumente Arrange Array ArrayProxy Arrays Arten Assembleur Assign Assignation Assistant Assumo
AsyncGeneratorType AsyncIOInteractiveConsole AsyncIterable AsyncIteratorPrototype AsyncKitState Attend Auf Aufgabe
Aufgezeichnete Auflisten Aufrollen Aufrufform Auftragsende Aufzeichnungen AugLoad Ausdrucks Ausentea Ausenten
Ausgabeadressradix Ausgabedatei Ausgabeentleerung Ausgabefelder Ausgabeformat Ausgabemodus Ausgaben Ausgabestroms
Ausgabezeile Ausgeben Ausgelassen Aushandeln Ausliefern Auswahlstatus Auswertung Autentificando Authenticatie
Authentication AutoComplete AutoCompleteWindow Automatic Automatically Automatische Autres Auxiliar Auxiliares Avance
Averti Avertir Aviso Avoiding BAD_CERTIFICATE BASE64 BASIC_FORMAT BELL BELOW_NORMAL_PRIORITY_CLASS BEWARE BINBYTES8
BINGET BININT BININT1 BININT2 BINPUT BINUNICODE BNF BOM32_LE BOM64_BE BOM_LE BOM_UTF16 BOM_UTF16_BE BOM_UTF32_LE
BOM_UTF8 BUILD_TABLE BUILTIN_EXCEPTION_LIMIT BUSINESS BUT BYTEARRAY8 BZ2Compressor BZ2Decompressor BabylMessage
Backends Bad BadOptionError Balance Band Baptiser BareQuotedString Barre Basculer BaseContext BaseSelector
BaseSubprocessTransport BaseTransport Bash Basis Baud Bearbeitungsanfrage Because Bedenken Bedoelde Beende Befehls
Befehlsauflistung Befehlstyp Befehlszeilenprogramm Before Begrenzer Begriffe Behandlung Beheben Bei Beim
Beispielsweise Belachelijk Belangrijk Bent Benutzen Benutzerinformationen Benutzers Bereichen Bereiches Bereinigen
Bereits Bereitstellung Bericht Besch Beschreiben Besitzer Besoin Bestanden Bestandsgrootte Bestandteil Bestehendes
Bestimmt Betrag Betreffzeile Betrete Beware Bewirkt Bezeichner Beziehungen Bezig Bibliothek Bien Binary Bind Binden
Bindung Binnumber Bisecting Bissection Bitzeichenkette Blobs Blocken BlockingIOError Blocks Bloom Bloqueo Bloquer Body
Bodys Bogus Bold_toggle Borrada Borrar Bourne Bradburn Braunsdorf Bring BrokenBarrier BrokenPipeError
BrowserMutationObserver BufferTooShort BufferWrite BufferedIOBase BufferedRWPair BufferedReader BufferingFormatter
BufferingHandler Bug BuiltinImporter Busca Buscando Bye Byteanzahl BytesFeedParser BytesHeaderParser BytesIO CACHE
CALL_INTRINSIC_1 CALL_INTRINSIC_2 CAN_USE_PYREPL CAPA CATEGORY CATEGORY_DIGIT CATEGORY_LOC_NOT_WORD CATEGORY_LOC_WORD
CATEGORY_SPACE CATEGORY_UNI_SPACE CATEGORY_UNI_WORD CAUSED CDLL CELL CERTIFICATE_UNKNOWN CFBinaryPList CFLAG
CHANGE_CIPHER_SPEC CHARACTER CHECK_CRC64 CHECK_METHODS CH_LOCALE CLI CLIENT_AUTH CLIENT_KEY_EXCHANGE CLOSE CODESIZE
COLOR_PAIRS CONFORM CONNECTION_TIMEOUT CONNECT_PIPE_INIT_DELAY CONSOLE_CURSOR_INFO CONTENT_TOO_LARGE CONTIG CONTRACT
CONVERT_PATTERN COPY_FILE_ALLOW_DECRYPTED_DESTINATION COPY_FILE_COPY_SYMLINK CO_COROUTINE CO_FUTURE_UNICODE_LITERALS
CO_ITERABLE_COROUTINE CRAM CREATED CREATE_NEW_CONSOLE CREATE_NO_WINDOW CS8 CTE CT_co Cache Cadenas Calcul Calcular
Call CallableProxyType CalltipWindow Cambios Can Candidato Capacidades Capacity Carattere Caricamento Carriage
Casagrande Casse Castellano Cela Cependant Certaines Certains Cet Cette Chamberlain Changement Changements Changes
Changt Character CharacterString Check CheckedColor Checkout Chemins Chet Chiama Child ChildBrowserTreeItem
ChildProcessError Chunk Cible ClassFoundException ClassName ClassVar Cleanup Clear Cleared Clearing Clearsign
Clearsigned Clone Clones CloseHandle CodecInfo Coffee Coma Combinaisons Combination Combine Command CommandCompiler
CommandName Commands Commits Committen Communication Commutation Como Compare Compares Comparison Compat32
Compatibility Complete CompletingReader Comportement Compter Compute Concatenate ConditionProxy Conditionnel
Conectando Conffile Config ConfigDialog Configurar Configuratieopties Conflicts Confronta ConnectPipe Connected
Connecting ConnectionResetError Connexion Consente Consider Considera Consulta Consultare Consultez ContStr Container
Contents Contenu ContextDecorator ContextVar Continua Continuer Continuing Continuous Contrassegni Control Controlla
Controller Convenience ConversionSyntax ConvertingTuple Convertir Cookie Cookie2 CookieJar CookieJar____ Copy
Coredumps CorkedRequest CoroutineType Correction Corrupt Corruption Could Count Counting Cow Crea Create
CreateFileMapping CreateNamedPipe Created Creates Creating Creazione CryptGenRandom CurrentKeys Currently
CustomerModel CwdError DC1 DEBUG DECODE_ERROR DECOMPRESSION_FAILURE DEFAULT_CHARSET DEFAULT_FORMAT DEFAULT_IGNORES
DEF_ANNOT DEF_IMPORT DEL DELETE DEVNULL DISCLAIMED DISCLAIMS DONT_ACCEPT_TRUE_FOR_1 DOT DOUBLESTAREQUAL DST
DUPLICATE_SAME_ACCESS Dabei Dans DatabaseUser DatagramRequestHandler DatagramTransport Datei Dateibildungsvorschrift
Dateiinformationen Dateiliste Dateimodi Dateinamensbestandteils Dateinamentransformationen Dateioperanden Dateistatus
Dateisystemplatzverbrauch Dateisystemstatus Dateityp Dateiunterschied Dateizeit Datensatz Datenverbindungsaufbau
Datumsanzeige Datumsdatei David DbfilenameShelf Deaktivieren Deaktivierung Deben Debian Debuggen Debugger Debugopties
Decimal Deckblattes Declare Decnumber Decodes Decompressione Decorator Define Definiert Definition Definitionen
Definizione Dekomprimierung Delegation Delete DeleteCommand Demander Depot DeprecateConfig DeprecationWarning Der
Dereferenzieren Dereferenzierung Des Desactiva Desc Descargados Descargar Desconfigurando Descripciones Deselect
Desired Deskriptor Details Deux Development Devi Dialog Dichte DictWriter Dictionary Die Diferencias Differences
Differenzverkettung Diffs Diffusion Ding DirBrowserTreeItem Direction Directory Direktive Disables Disabling Displays
Dispo Distribution Ditto Divides Diviendo DivisionImpossible DllGetClassObject DocFileSuite DocTestCase Does Dokument
Dokumentation DomainLiberal DomainStrictNonDomain Done Dopo Doppelpunkte Dorsale Double3 Dpkg Dringende Druck Duplique
Durchgang Durchschnittslast Dutch ECHOK EDIPartyName EEXIST EHLO ELOOP ENABLE_WRAP_AT_EOL_OUTPUT
END_CENTRAL_DIR_LOCATOR_SIZE_64 END_OF_EARLY_DATA ENOENT ENOPROTOOPT ENTERED EOF EPOLLOUT EPSV
ERROR_CONNECTION_ABORTED ERROR_PRIVILEGE_NOT_HELD EVENTLOG_ERROR_TYPE EVENT_READ EXCLAMATION EXITED EXPECTATION_FAILED
EXPIRED EXPR EXPRESS EXT1 EXT2 EXT4 EXTENSION_SUFFIXES Eccetto Edit EditCommand Effekt Ein Einbindung Eingabebytes
Eingabefeld Eingabepuffer Eingabewert Eingebe Einreichen Eintragen Eintragsnamen Element Elementos Elenca Elimina
Eliminada Eliminerei EllipsisType Elternteils Elternverzeichnis Elternverzeichnisse Emacs EmailMessage Emit Empaqueta
Empfohlene EmptyHeaderError Empujar Enable EncodedWord EndElementHandler EndLineDelegator Ende Endposition Endungen
Engelse Englisch Enregistrement Enter Entferne Entfernens Entfernt Entpackbefehl Entrando Entro Entry Entstehungszeit
EnumMeta EnumType Enumerating Epoch Epoche EpollSelector Equivalent Erfolg Erkennung Error ErrorDuringImport Errors
Erscheinen Ersetzen Ersetzungstiefe Erwartetes Erweitern Erweiterte Erweiterter Erweiterung Erzeugen Erzeugung
Erzwingen Erzwingt Escala Esco Esegue Espace Espaces Essential Establece Estas Este Estimate Esto Etichetta Evaluate
Evaluation EventProxy EventQueue Eventuele Everyday Evitando Examples Exception ExceptionGroup Exclure Execute
Executing Exemples Existen Existenz Existierende Existing ExitStack Exiting Exitkode Export Exportar Exporteur
Expresion Expressions ExtPage Extension ExternalClashError Externo Extract Extracting Extraction Extracts Extrahierte
Extrait FFFD FIFO FILE_ATTRIBUTE_ARCHIVE FILE_ATTRIBUTE_NO_SCRUB_DATA FILE_ATTRIBUTE_READONLY FILE_FLAG_OVERLAPPED
FILE_GENERIC_READ FILE_TYPE_CHAR FLAGS FORBIDDEN FORMAT FORMAT_ALONE FREE FRIDAY FROZENSET FTP FUNCFLAG_CDECL
FUNCTIONS Fait Fall Fallen Fallimento Falling Falsche Familia Fehl Fehlende Fehlendes Fehlerfalle Fehlerkontexts
Fehlern Fehlers Fehlerverursachendes Fehlgeformter Fehlgeschlagen Fehlschlag Feldangaben Feldelement Feldern Feldnamen
Feldwert Fertigstellen Fetch Fetched Fetching Feurzig Fichero Fifos File FileExistsError FileIO FileList
FileNotFoundError FileReader Filename Fill Filtering Filtern Filtrer Finally Find Finds Fingerabdruck Fini Fix Flags
FlowControlMixin Folgende Folgender For Forceeropties Forcer Forces Fordere Forget ForkServerContext ForkServerProcess
ForkingPickler ForkingUnixStreamServer Format FormatError Formate Formatieren Formatierungszeichenfolge Formato
Formats Formatspezifikationen Formatzeichen Forschrittsanzeige Fortschrittsinformationen Found Fourniture Foute Fragen
FrameInfo FrameType Frammento Free Freie Freigeben Freiraumzeichen Fremdprogramme From FrozenImporter Full
FunctionType Funktionsaufruf Fusionando GATEWAY_TIMEOUT GET_SIZE GMT GNUTYPE_LONGNAME GNUTYPE_SPARSE GNU_TYPES
GROUPREF_EXISTS GROUPREF_IGNORE GROUPREF_LOC_IGNORE GROUPREF_UNI_IGNORE Ganzzahl Ganzzahlen Geben Geburt GenProto
Genauigkeit Genauso Genegeerd Genera GeneralizedTime Generates GeneratorExit GeneratorType Generazione Gerhard
Gesamtmenge Geschreven Gesetz Gestione Get GetCoreKeys GetExitCodeProcess GetKeyBinding GetKeySet GetLastError
GetOption GetQueuedCompletionStatus GetSectionList GetSelectedIconName GetSubList GetText GetUserCfgDir Giuseppe Give
Gleiche Gleitkommafehler Gleitkommazahl Glob Glocke Gordon Grand GrepDialog Groupe Grund Gruppe Gruppenbesitz
Gruppenmitgliedschaften Gruppierung Guillem HACCEL HANDLE HAS_NPN HAVE_ARGUMENT HAVE_CONTEXTVAR HBRUSH HDWP HEADER
HEADER_QUOTED_VALUE_RE HELP HHOOK HIDE_FOCUS_OUT_SEQUENCE HKEY_CURRENT_USER HKL HOME HRESULT HTTP_COOKIE
HTTP_PATH_SAFE HTTP_VERSION_NOT_SUPPORTED Hacer Haertel Halb Handling Handshaking Hangup Hardwareplattform Has Hash
Hashtabelle Haupt Hauptarbeitsverzeichnis Hauptarchiv Hauptbefehle Hauptbranch Hauptproblem Hay HeaderDefect
HeaderParseError HeaderParser HeaderRegistry Heb Held HelpParser Helper Henrie Here Hervat Hetzelfde Hex Hilfethema
Hilfsbefehle Hintergrundwartung Hints Hinweis Histogram HistoricalReader Historie Historymechanismus Hochladen Hold
Holen Home Homepage HtmlDiff HttpAgent HttpSignatureError Huebner Hunk Hutnotation Hyper HyperParser HyperText ICONDIR
ICRNL IDLESTARTUP ID_CHARS IEEE_854 IGNCR IMAP4 IMAP4_SSL_PORT IMAP4rev1 IMapUnorderedIterator INAPPROPRIATE_FALLBACK
INDEX_PATTERN INFINITE INFO INSERT INT INTERPRETER INTERRUPTION IN_IGNORE IPPROTO_IPV6 IPPROTO_TCP IPV4_RE IPV6LENGTH
ISEARCH_DIRECTION_NONE ISNONTERMINAL ISO8601 ISPEED ISTRIP ITER_KEYS IXON Ich IconvLiteEncoderStream Identidad
IdleConfParser Ign Ignore Ignorer Ignoriere Ihnat Ihrem Ihren Ihrer Illegal Immer Immetti Impacchettato
Implementierung Import ImportError ImportWarning Important Importer Impossible Imprime Inactivo Indelingsversie
IndentationError IndentedHelpFormatter Index Indexdatei Info Information Informationen Informationsdateien Informative
Ingelogd Inicia Initialisiere Initialisieren Initializing Inodes InsertCommand Install Installation Installing
Integral Integrate Intel64 Interacting Interaction InteractiveConsole InteractiveInterpreter Intercepter Interdiff
Interfaz Internaldate2tuple Interno Interpolation InterpolationError InterpolationMissingOptionError
InterpolationSyntaxError Interpretation Interpreted Interprozesskommunikation Interrogators Interrompo Interrotta
Interrupt Interrupted Intnumber InvalidAlgorithmError InvalidBase64CharactersDefect InvalidBase64LengthDefect
InvalidContext InvalidFileException InvalidParamsError Invio Invocation JANUARY JSON JUNK Jahren Jahrhundert Jan
JavaScript Jim Jobbez Jobsteuerung Join JoinableQueue Junk KEYRELEASE_SEQUENCE KEY_CTAB KEY_EVENT KEY_EXIT KEY_LEFT
KEY_OPEN KEY_PRINT KEY_REDO KEY_SCANCEL KEY_SSAVE KEY_UPDATE KQ_FILTER_READ Kandidaat Kein Keine Keinen Kemp Kennung
Kennungen Kernel KernelDensityEstimation Kernels Kernelversion Kette KeyEncryptedError KeySpecError Keymapnamen
KeysView Kill Kindsprozess Kingdon Klappe Klein Klonens Klons Knuth Kollationszeichen Kommandonamen Kommandos
Kommandostapelposition Kommentaren Kommentarzeichen Kompilieren Kompressionsoptionen Kompressionsprogramm
Komprimierungsgrad Komprimierungsstrategie Konf Konfigurationsdatei Konfigurationserweiterung Konfigurationsfehler
Konfigurationsparameter Konfigurationsstring Konfigurationszeile Konfliktmarker Konfliktstil Konqueror Konstruktionen
Kontext Kontrollpunkte Kontrollpunkts Konvertieren Konvertierung Kopfbereich Kopfteil Kopfteile Kopfzeile
Kopfzeilennummerierung Kopieert Kopiert Korte Kriterium Kth Kurzanleitung Kurzformat Kurzschrift LCMAP_LOWERCASE
LC_ALL LIABILITY LIABLE LIMITED LITERAL LITERAL_CODES LOAD_ATTR LOCALHOST LOG4 LOG_DAEMON LOG_INFO LOG_KERN LOG_LOCAL0
LOG_LOCAL1 LOG_LOCAL2 LOG_LOCAL4 LOG_LOCAL6 LOG_LOCAL7 LOG_NOTICE LOG_NTP LOG_USER LOG_UUCP LONG1 LOSS LPARAM LPCSTR
LPDWORD LPMSG LPUINT LPWIN32_FIND_DATAA LSQB Label Laden Ladens LambdaType Lancement Language Lasse Laufwerk Layout
Leaving Leben Ledig Leerraum Leerzeilen Leest Legends Legt Leidende Leitung Lesefehler Lesen Lesewartezeit Levin
Leyendo Lib Library LibraryLoader Licenza Liefert Liens Liest Ligne Lijst Limit Limite LineNumbers Lines Link Links
Listando Listar Liste Listing Listo Lists Literal LittleEndianStructure Loading Local Log Loggers Login LoginOpts
Loginname Longs Lookups Los Luego MAGENTA MAGIC_NUMBER MARCH MARK MASK MAXGROUPS MAXREPEAT MAX_EMAX MAX_PREC
MC_CONTROL MC_ENTER MC_FOCUSIN MC_FOCUSOUT MC_KEYRELEASE MC_LEAVE MC_MOUSEWHEEL MC_OPTION MD5 MESSAGE_HASH
MESSAGE_LENGTH MIMEVersionHeader MIN_EMIN MIN_ETINY MODE MOUSE_EVENT MSIEDBCookieJar MSVC Mac Magia MailboxList
Maildir MaildirMessage Main MakeProxyType Makros Malard Malformed Manage Manca Manche Manipola Manipulate
Manipulateurs Manipulators Manquants Manual Manuel Map Mapeo MappingProxyType Mar Marcando Mario Mark Marking
Maschinenarchitektur Maskierung MaybeEncodingError Meaning Mediums Meerdere Mehr Mehrfachauswahl Meinten Member
MemoryCookieStore Menschen Merge Merveilleux Messa MessageClass MessageError MessageID MessageIDHeader Messaging Met
MetaPathFinder Metadaten MetavarTypeHelpFormatter MethodWrapperType Mette Middle Migrating Miller Milo MimeParameters
MiniPass Minus Minuten Mirror Mise Missing MissingHeaderBodySeparatorDefect MissingRefError Mlynarik Mod ModelBase
Modemsteuersignale Modi Modifica Modifications Modifiche Modifie Modifier Modifikatoren Modifiziert ModuleFinder Moet
Molte Moltiplicazione Monaten Monats Monday Montado Montato Monto More MoreLinesCallable Most Mostrar Mot Mounted
MouseWheel MozillaCookieJar Mucca MultilineContinuationError MultipartConversionError Multiple Muss Mustern Musters
NAME_MAPPING NETSCAPE_HEADER_TEXT NEWSESSION_TICKET NEWTRUE NFL NONSPACECRE NON_AUTHORITATIVE_INFORMATION NORMAL
NORMAL_PRIORITY_CLASS NOT_FOUND NOT_LITERAL NOT_LITERAL_IGNORE Naam Nachfragen Nada NameConstant NamedTemporaryFiles
NamedTuple NamedTupleMeta Namensbereiche Namenserweiterung Namensfeld Nameref NamespaceProxy NamespaceViewer NannyNag
Naviguer NegInf Negation Nested_in_func NetBSD Neu Newline Next Niet Nieuwe Ninguno Nobody Nom Non NonPrintableDefect
None Nope Normalfall NotFoundError NotImplementedError Nothing Noting Ntes Null Nullzeichen NumericString Nutzen
Nutzersignal OBJ ONLY OPTCRE_NV OPTIMIZED_BYTECODE_SUFFIXES OPTIONAL OP_UNICODE_IGNORE OSPEED OSX OUT ObjectTreeItem
Objekterstellung Objektexistenz Objektliste Objektname Objektnamen Objektquelldaten Objektspeicher Objets Octal Oder
Offset Ofrece Oids Oktalfolgen Oktalformat Oktalzahl Old OleDLL Ongeldige Onverwachte Open OpenFileMapping OpenProcess
OpenSSL Operatoren Operators Operazione Ophalen Oppure OptParseError Optimale Optimierung Option OptionError
OptionParser OptionValueError Optional Optionenzeichen Optionsblatt Optionsnamen Optionsparameters Ordenando Ordering
Ordinamento Ordnung OrgConfig Original OriginalAgent Other OtherName Otro Ottiene Oude OutdatedConfig OutputChecker
OutputString Outputs OutsideDestinationError OverflowError Overgeslagen Owner PARTIAL_CONTENT PASSWD PATCH
PAX_NUMBER_FIELDS PAYMENT_REQUIRED PDWORD PEM PEM_FOOTER PEM_HEADER PERFORMANCE PERSID PHANDLE PHKEY PID
PIPE_ACCESS_DUPLEX PIPE_ACCESS_INBOUND PIPE_READMODE_MESSAGE PLUSEQUAL POINTER POP POP3 POP3_PORT POP3_SSL
POP3_SSL_PORT PORT POSITIONAL_ONLY POSITIONAL_OR_KEYWORD POSIX_SPAWN_CLOSE POSIX_SPAWN_DUP2 POST POWER PRAGMA_NOCOVER
PROCESSING PROCUREMENT PROTOCOL_VERSION PROTO_MINIMUM_SUPPORTED PULARGE_INTEGER PULONG PUNCTUATION_KEYS PWCHAR PWD
PWIN32_FIND_DATAA PYTHON PYTHON3_IMPORTERROR_EXCEPTIONS PYTHONDOCS Paar PackJob PackSync Packaged Packages Packen
Packet Page Pager Pagina Paginate Paketarchitektur Paketarchiv Paketdatei Paketdateien Paketfenster Paketiert
Paketierung Paketname Paketnamen Paketquellen Paketstatus Paquete Paquetes Paquets Para ParamSpec ParamSpecArgs
ParameterizedHeaderValue Parece Parker Parse ParserBase Part Parte Pas Passa Passiver Patch Path PathBrowser
PathBrowserTreeItem PathEntryFinder Pathspec Pattern PatternError PeekNamedPipe PendingDeprecationWarning Peralta
Perform Performance Perhaps Permanent Permettre Permutation Pete Pfad Pfadsegment Pfadspezifikation
Pfadspezifikationen Piano Pick Picking PickleError Picorage Pinard Pinned Pipe PipeHandle Pipes Plaats Plan
Plattenplatz Plattformen PlistFormat Plus Plusieurs Poedit Policies Policy Pollen Pool Porcelaine Porras Position
Positionsparametern Postmaster Potenzen Pousser Pre Prefix Preimmagine Premature Prende Prendre Preparando Prepare
Preserva Press Prints ProUser ProactorEventLoop Probando Probiere Problem ProcessPoolExecutor Processen Procestijden
Produceert Produkt Programa Programme Programmes Programmnamen Programmversion Project Projektarchivs Propagating
Propagation Properly Proporcione Proposer Protected Protocolfouten Protokolldatei Protokolls Provee Providing
Provisiones Proxy Prozentsatz Prozesnummern Prozessbearbeitung Prozesses Prozessnummern Pruebas PseudoExtras Public
Puis Pullen Pulling PurePath PurePathBase PurePosixPath PureWindowsPath Purging Push Pushing Putting
PycInvalidationMode Pythonic QUIT QUOTE_ALL QUOTE_NONE QUOTE_NOTNULL Quadstate Quellarchive Quelques Questa
QueueListener Quit Quitte Quoting RECIP_BPF RECT RECURSIVE_MUTEX REGISTRY_KEY REGISTRY_KEY_DEBUG REPEATING_CODES
REPLACEMENT REPORTING_FLAGS REPORT_ONLY_FIRST_FAILURE REQUEST_TIMEOUT RESET_ERROR RESTORE_SEQUENCES RETURN_CONST
RFC1035 RFC2047_CHROME_LEN RFC2231 RFC2822 RFC3596 ROUND_05UP RPC RPOP RTLD_GLOBAL RTLD_MEMBER Raccolta Raccroche
Ramey Randy Rangschikken Rapatrier Raphael Rapportez Rate Rational RawArray RawDescriptionHelpFormatter RawIOBase
RawTurtle RawValue Reactivando Reactivating Read ReadConsoleInput ReadError ReadFile ReadStreamSync
ReadSubprocessPipeProto ReadableSetEncoding Reading Readline ReadlineAlikeReader Readlinefunktion Reads Realiza
RebuildProxy Receiving Rechnernamens Rechnerstarts Rechten Rechtsverschiebung Recibiendo Record Recordgrootte
Recreados Recuerda Recuperare Recupero Recursive Redefiniendo Reduce Reebef Reemplaza Reemplazando Ref Referencias
Referenz Referenzierte Refmap Refresh Refreshing Refspec Refuserait Refusing Regex Register Registrar Registrieren
Reihenfolge Reinstall Reinstallation RelativeOID Release4 Reload RemoteDisconnected RemoteError Removes Remplacer
Remplir Renamed Renommage Renomme Renvoie Repeat ReplaceDialog Reporta Repositories Repris Request RequestHandlerClass
RequestJar RequestSigner RequestSigners Requiere Required Resituisce Resolved Resource ResourceContainer Ressource
Restaurer Rester Result Resultierende Resume Retrieve Return Returns Reuse Revert Reverten Revisa Revisionen Rewinding
Reynolds Riattivo Ricezione Richard Richiesta Ricreato Ridenominazione Rif Riga Rilevamento Rimozione Rimuove Rinomina
Riscrive Roa Robbins Rollover Rommel Root Ross Rota Rotates RouteComponentMarker Run Runlevel Ruota SCM SCOPE_MASK
SCROLL SECURITY SEE_OTHER SEL SEPTEMBER SERVER_KEY_EXCHANGE SERVICE_UNAVAILABLE SF_APPEND SGML SHORT SHORT_BINSTRING
SHOULD SHUTDOWN SIG_DFL SIZE SLASHEQUAL SMTPAuthenticationError SMTPConnectError SMTPNotSupportedError
SMTPServerDisconnected SMTP_SSL SOCK_RAW SOH SORT SO_ERROR SO_KEEPALIVE SO_TYPE SO_UPDATE_ACCEPT_CONTEXT SPACE8
SPECIAL SRE_INFO_CHARSET SRE_INFO_LITERAL SSLAgainErrors SSLError SSLWantReadError SSL_ERROR_SYSCALL
SSL_ERROR_WANT_WRITE SSL_ERROR_ZERO_RETURN STARTF_FORCEOFFFEEDBACK STDWIN STD_ERROR_HANDLE STILL_ACTIVE STOR
STRING_END_ZIP_64 STYLE ST_MODE ST_SIZE SUBSTITUTE SUCCESS SUPPRESS_HELP SUPPRESS_USAGE SWITCHING_PROTOCOLS
SYSLOG_UDP_PORT Sachen Saisissez Salir Salva Salvar Same Sammlung Samuel Sans Santiago Satisfy SaveStack Saying
Sblocca Scanning Scansione Scarica Scarta Schalter SchemaObject Scherenmarkierungen Schleife Schlusszeichen
Schreiboperationen Schrittweises Score Scritto Scrittura Scrivano ScrollConsoleScreenBuffer ScrollableTextFrame See
Seek Segmentierungsverletzung Segnale Seitenbereich Seitenkopf Seitenvorschubangaben Sektionen Selbst Select
Selecteren Selectie Selecting Selection Selector SelectorKey SemLock Sempre Senden SendfileNotAvailableError Sending
Serialize Serie ServerClass Services SetConsoleMode SetMenu SetProcessDpiAwareness Sets Setting Seul Seuls Sfoglia
SharedMemory ShedPage Shellfunktionen Shelloption Shells ShutDown Sicherheitskontext Sicherungs Sicherungskopie
Siempre Signalaktion Signale Signature SignatureParseError Signaturen Signo Simon SimpleContextManager Simulation
Sincronizando Sind Sinon Sintassi Situation Size Skalare Skip Skipping Sleutelwoord Slot Sobrescribiendo Sockets
Software Solaris Some Something Somme Sommige Son Sonderzeichen Sonstiges Sorry Sortiere Sortieren Sortierregeln
Sortierungen Sottocomando Sottomoduli Souhait Source SourceLoader Spannungsausfall Spazi Speciaal Specifica
Specificeer Specifies Specifying Speicher Speicherabbild Speicherplatz Speichers Speicherverbrauch Spezial
Spezialdateien Spezialfall Spezifikationen Spiegelarchiv Splitchars Splitting SpooledTemporaryFile Springe Springen
Springt Sprongrichting Spule StackObject StackViewer Stage Stand Standardeingabe Standardeinstellung
Standardeinstellungen Standardkonfigurationswertes Standardverhalten Standardwert Start Stashinformationen Staten
Statically Status Statuslogger StdInputFile Stel Stelle Stern Steuerung Stil Sto StopAsyncIteration Stoppen
StrFormatter Strategie Stream StreamError StreamReader StreamReaderProtocol Strichen StrictParsingError String
StringDecoder StringPrep StringVar Strukturierte Stuart StubObjectTreeItem Stunde Stunden SubFormat Subclass
Subexpressies Submodules SubprocessError SubprocessTransport Subroutinenaufruf Subservice Substitution Substring
Subtract Subversion Success Suche Suchkriterien Suchpfad Sucht Suchzeichen Suddivide Suddivisione Summary
Summenalgorithmus Sun SunOS SupportsAbs SupportsFloat SupportsRound Supprimer Sus SymbolTable SymbolTableFactory
Symbolliste Symlink Symlinks Synchronisieren SynchronizedArray SynchronizedString Synchronizing Synonym Synonyme
Syntax SyntaxError SyntaxWarning Syntaxfehler Syntaxis SysLogHandler System SystemRandom Systemausfall Systembusfehler
Systemstart TAKEN_FROM_ARGUMENT1 TCP_NODELAY TERM TEXT TOKEN_ENDS TORTIOUS TUPLE1 TUPLE2 TUPLE3 TYPE_ALIAS
TYPE_ATTRIBUTE TYPE_CHECKER TabError Tabelle Tabulatoren Taille Tasks Tastaturtabelle Tastenfolge Tastenzuordnungen
Tcl Team Teilmenge Teilweise Temporizador Termina Terminal Terminalattribute Terminaleingabe TerminateProcess
Terminated Terminer TestFrozenUtf8_2 TestFrozenUtf8_4 Testing Text TextDoc TextWrapper Textdateien Textes Textmodus
Textspalten Thank Thanks That There They Thielow Thread ThreadGroup ThreadPoolExecutor ThreadingTCPServer Thu Ties
Time2Internaldate Timeout TimeoutError Timer TimerHandle Tip TitledHelpFormatter TmpOpts Toetsbindingen TokenizerIter
Ton TooltipBase Toont Tout Trabajando Trachten Traditional Traite Traiter TransformState Transforms Translate
Translation Trap Traphandler Trasformazioni Traversierung Traversing Treat Treating Tree TreeNode Trennzeichenliste
Tronquer Trop Trovata True Trunca Truncate Trying Turn TurtleScreenBase Tuttavia Tutte Type TypeVarTuple TypeVars
UF_DATAVAULT ULONG UNCHECKED_HASH UNICODE UNKNOWN_PSK_IDENTITY UNSUPPORTED UPDATEINTERVAL UPGRADE_REQUIRED USHORT
USTAR_FORMAT UTF UTF8 Ucciso Uguaglianza Ultimi Umbenennung Umbenennungen Umbruch Umgebungsvariablen Umleitung
Umwandlungsangabe Umwandlungsfehler Unbekanntes Unbenutzbares Unbind Unbundling Undefined UndoDelegator Unendlich
Unerwartete Unerwarteter Unescapes Unhandled Unicode UnicodeEncodeError Unimplemented UnimplementedFileMode Unisce
Units UnixBrowser UnknownProtocol UnknownTransferEncoding Unlike Unmerged Unmet Unpack Unpacking UnpublishConfig
UnregisterWait Unstage Unsupported Unterscheiden Unterschiedliche Untersuchen Unterverzeichnisse Update Updates
Updating Upon Urheberschaft Ursprung Ursprungs Usa Usado Usar Usare Used UserDict Usuarios Utilisation Utiliser
VARIANT_ALSO_NEGOTIATES VERASE VERSION VK_MAP Vaca Valideerbare Valider Valora Valore Value ValuesView Valuta VarTrace
Variabili Variable Variablen Variablenreferenz Variablenzuweisung Variables VariablesTreeItem Veel Veld Verarbeiten
Verarbeitungseinheiten Verbindung Verbindungen Verbindungszeichen Verdichten Verdoppeln Verf Verfolgen Verfolgung
Vergelijkt Vergleichsergebnis Vergleichsoperatoren Verifica Verifying Verlaufseintrag Verlaufsersetzung Verlege
Verlust Vermeide Vermeidet Verneinung Vero Versandt Versatz Verschiebung Verschmelzungsfeldern Version Versione
Versionieren Versionsauswahlen Versionsinformation Versionskontrolle Versionstabelle Versuchen Verw Verwaltung Verweis
Verweise Verwerfen Verwijderd Verzeichnisname Verzeichnisobjekten Verzeichnisses Verzeichnisumbenennungen
Verzeichniswechsel Via Vielfachem Vielfaches Virtual Voir Volgende Voluto Vom Von Voorziet Vor Voranstellen
Voranstellungen Vordergrund Vorgabetrennzeichen Vorheriges Vorkommens Vorlagenverzeichnis Vorrang Vorschlag Vorspann
Vorzeichen Vorzeitiges Vos Vrai Vrzeichnis Vuoi WARRANTY WAVE WHETHER WIFSTOPPED WIN32_FIND_DATAA WIN32_FIND_DATAW
WINDOW_BUFFER_SIZE_EVENT WINFUNCTYPE WITH WSARecvFrom Wahl WaitForMultipleObjects Wally Wanneer WarningMessage Warte
Wartezeitangebe Wat Web WebDAV Webbrowser Wechselmedien Wecker Wege Weglassen Weist Weitere Weiterer
Weiterleitungsfehler Werte Werts What When Where Which WhiteSpaceTokenList WhoamiConfig Wie Wiederholungsanzahl
Wiederverwendung Wildcards WinError WindowsConsole WindowsPath WindowsProactorEventLoopPolicy WindowsRegistryFinder
WindowsSelectorEventLoopPolicy Wir Wire Wirkung With Working WritableState Write WriteStreamSync Wunderbar Wurzel
Wurzeldateisystems XCOFF XML Youngman Your ZERO_OR_MORE ZIP_DEFLATED ZIP_STORED Zahl Zeichenkettenvergleich
Zeichenklasse Zeichenklassen Zeichenklassename Zeichenklassenname Zeichenpositionen Zeilenanfang Zeilenbearbeitung
Zeilennummer Zeilenumbruch Zeilenvorschubs Zeitsperre Zeitstempel Zelfs Zerhacken Zero ZeroDivisionError Zieldatei
Zieldateien Ziffer Ziffern ZipAppError ZipFile Zirkularbezug Zitat Zitatstil Zonder Zudem Zugangsdatenspeicher Zugriff
Zugriffs Zugriffsberechtigung Zugriffszeit Zugriffszeiten Zum Zusammenfassen Zusicherung Zweierkomplement
Zweistelliger Zyklus _227_re _ASCII_ID_CHARS _ASCII_ID_FIRST_CHARS _AnyMeta _AppendAction _AttributeHolder
_BINARY_FORMAT _BITS_TRANS _BZ2_SUPPORTED _BaseNetwork _BufferedIOBase _CHALLENGE _CLEANUP_FUNCS _COMPRESS_LEVEL_BEST
_CONFIG_VARS_LOCK _CONSTANTS _CRAM_MD5_AUTH _ChainMap _ChoicesPseudoAction _CloseHandle _ClosedDict
_ContextManagerMixin _DEPRECATED_MSG _DataclassParams _DeprecatedGenericAlias _DumbXMLWriter _DummyModuleLock
_DummyThread _EMPTY _EVENT_READ _EXEC_PREFIX _ExceptHookArgs _ExceptionTableEntry _ExecutableTarget _FIELD _FIELDS
_FIELD_CLASSVAR _FILETIME _FRACTION_CORRECTION _FUNCFLAG_CDECL _FUNCFLAG_USE_LASTERROR _FlowControlMixin
_GeneratorContextManager _GenericAlias _HAS_FCOPYFILE _HAVE_SIGMASK _HEX_DIGITS _Helper _IGNORED_ERRNOS _INDENT
_INT_BITS _IS_BLANK_OR_COMMENT _IsoCalendarDate _KERNEL32 _KEYCRE _KeyedRef _LF _LINUX _LockType _Log10Memoize
_MAC_DELIM _MAXCACHE2 _MAX_COLS _MAX_DIGEST_LEN _MIN_CANCELLED_TIMER_HANDLES_FRACTION _MISSING_TYPE _ModifiedArgv0
_ModuleLockManager _NOT_FOUND _NamedIntConstant _NamespaceLoader _NotIterable _OPT _OPTION_DIRECTIVE_RE _OPT_TMPL
_OS_GETTERS _OrderedDictKeysView _OutputRedirectingPdb _PIP_VERSION _PKG_DIRECTORY _POINTL _PREFIX _PY_COMPILED
_PY_FROZEN _PY_SOURCE _PY_VERSION_SHORT _PollLikeSelector _PopenSelector _Printer__lines _ProactorSocketTransport
_ProactorWritePipeTransport _QUOPRI_BODY_ENCODE_MAP _QUOPRI_MAP _REPEATING_CODES _ReadState _ReadlineWrapper _SEP
_SHM_NAME_PREFIX _SQRT2 _SSLProtocolTransport _SUCCESS_CODES _SelectorDatagramTransport _SelectorSocketTransport
_SendfileFallbackProtocol _Sentinel _ServerSelector _SharedMemoryTracker _SignedInfinity _SimpleBinder
_SpecialGenericAlias _SpoofOut _StderrHandler _Stop _StoreAction _StringGlobber _StringIO _SubParsersAction
_TLSAlertType _TLSMessageType _TemporaryFileArgs _TextIOBase _ThreadHandle _UNIVERSAL_CONFIG_VARS _UNPACK_FORMATS
_UnescapedChars _UnixWritePipeTransport _VAR_POSITIONAL _WAIT_OBJECT_0 _WIN32_CLIENT_RELEASES _WRITE_BUFFER_SIZE
_WeakValueDictionary _WindowsConsoleIO _WindowsSubprocessTransport _Zero __cast __concat__ __debugger_used __doc__
__iand__ __ifloordiv__ __init__ __isub__ __length_hint__ __members__ __ne__ __post_init__ __safe_for_unpickling__
__self__ __sleep0 __stdout__ __step_run_and_handle_result __stringBody _abc_instancecheck _accept_connection2 _access
_action_groups _alive _app_protocol_is_buffer _app_state _as_int2 _asdict_inner _ast _asyncgen_firstiter_hook
_asyncgens _attributes _bakfile _bootstrap_external _buf _buffer_decode _buffer_encode _build_localename _builtin_cvt
_cache2 _calibrate_inner _cc _change_notifier _checkReadable _check_alive _check_callback _check_for_early_dl_end
_check_shutdown_timeout _cls_type _comparable_version _compile_template _container _convert_signed_num _count_to_size
_create_async_exit_wrapper _create_cb_wrapper _create_transport_context _cuf1 _cuu1 _date_from_string _days _dch
_decode_base64 _deduplicate _defaultFormatter _default_dict _digits2int _do_cmp _drain_waiters _dump_sequences
_encode_base64 _eof _escape _exact_half _exec_prefix _exit _explain_to _extension_registry _fail_neg _fancy_replace
_fields _file_length _fileobj2output _filter_handle_list _filter_trace _filters _finalizer_counter _findLib_crle
_findLib_gcc _firstweekday _follow_symlinks _force_start_method _format_args_and_kwargs _format_number
_format_range_unified _formatparam _formatwarnmsg_impl _fspath _fut_waiter _future_repr _fwalk _get_back_transform
_get_exports_list _get_function_source _get_main_thread_ident _get_preferred_schemes _get_reader _get_running_loop
_get_typeddict_qualifiers _getattributes _glob1 _global_lock _group_by _gt_from_le _handle_conflict_resolve
_handle_multipart_signed _handlers _has_read1 _html5 _id2 _incref _ind _init_non_posix _initargs _instantiate
_intrinsic_1_descs _is_private _isoweek1monday _item_separator _json _keep_positive _line_buffer _localeconv
_localedirs _log10_digits _log10_lb _maintype _make_name _make_self_pipe _match_abbrev _meth_type _minimal_curses _mod
_modifier_names _monitor _months _msgstack _mswindows _newLine _nframes _nid2obj _node2info _number_left _obj _offset
_openhook _ord2ymd _pack_uint32 _path_importer_cache _path_splitroot _peek_unlocked _pencolor _poll _pop_message
_posix_split_name _posixshmem _precedences _proc _proc_gnulong _proc_gnusparse_10 _proc_pax _process_exited _read_char
_reader _real_close _reduce_ex_by_global_name _replace_transport _result_handler _rmtree_safe_fd _root_section
_sections _set_attrs _set_headersonly _set_ident _set_reuseport _share_option_mappings _should_resume_reading
_showwarning _shutil _sign _signature_fromstr _singlefileMailbox _sock_read_done _split _sqlite3 _sslcontext _starmap
_start_method _start_server _start_to_block _state_subsets _str2time _string _strip_ipv6_iface _strip_quoted_realnames
_study1 _supports_virtual_terminal _swappedbytes_ _table _task_name_counter _text_encoding _triplet_to_sequence _tuple
_txt2obj _typing _undo _unlink _unpack_uint64 _unpack_zipfile _unwrap_partialmethod _use_posix_spawn _utest
_wait_handle _wake_up_next _warn_unawaited_coroutine _warning _whitespace_matcher _windll_getnode _wrap_chunks
_writable _write_headers _write_object _ymd2ord _zero_sentinel _zombies aaneengesloten aangemaakte aanhalingen
aankoppelpunt aanmaakcontext aanmaken aanpassen aanstaat aantal aanvaardt aanvullende ab abandonando abandoned
abandono abblocken abbreviation abbreviations abcs abgearbeitet abgeleiteten abgeschaltet abgeschnitten abgespeichert
abgespeicherte abgewartet abilitare abilitate ability abnormaal abnormally abort_loop aborta aborted about above
abreviado abreviatura abschalten absent absoluteStart abspalten abstract abweichende abweicht abzurufen accept accepte
accepteert accepter accepting access accessed accessibile accessibles accettano acciones accommodant accommodates
accomodanti according account accounted accueil accum accumulate accumulateurs accumuler acelerar aceptada
achtervoegsels achterwaarts acknowledgment acquired acquisizione across actie actief actienaam actieve actif
action_group activated activation actualTarget actualizable actualizada actualizadas actuels acuda adapt add addBOM
addChunk addData addDependency addFile addFilesAsync addFilter addInitialKeywords addLevel addLevelName addListener
addMetaSchema addOptionType addQueryPrefix addSchema addTest add_argument_group add_label add_option added addgroup
addition additionally additionnelle additionnels additions addonGypi addpackage addr2 adelantada adjacents adjustment
adler32 adlist admin admindir admitido adresses advertencia advertir adyacentes aeEnd af afbreekbreedte afbreken
afdalen afdrukken afectan affectation affected affects affichables affichage affichages afgebouwd afgekapte afgemeld
afgesloten afin aflopend afsluit after afterPrefix afterUser afterwards ag_code age aggiornabile aggiornati aggiunge
aggiungendo aggiungila aggiuntiva agli ago agrandir agregado agregarlos ahead ai ai1 ai2 aie ait ajout ajuntada
aktualisieren aktualisierenden aktualisierten aktuelles akzeptiere alcuni aleatoria aleatorios alert alerta alessandro
algInfo algo algoName algorithm algorithmic alguien alguna alias_details aliased aliases align aligned aligner
alignera aligneront alignment alimentation alinea allConfs allEntriesStream allErrorsOption allKeys allPaths
all_sequences alle alleen alles allgemein allineamento alloc allocate allocated allocati allocation allocations
allouer allow allowHalfOpen allowUnknown allow_line_numbers allowance allowed almacenar along alongside alpha
alphabetically alphabetisch alphabetischer alphanums already also altName altdir alte alten altera alteren alternate
alternateMsg alternatieve alternatieven alternatif alternatifs alternativi although altkey am ambas ambiente ambigu
amont amount amounts amples an anInteger analizaban analizzare analysable analyse analysieren ancestor ancorata ancre
and andHasWriteAccess andRemoveEmptyParents andResolveDeps andWarnErrors andere anderem angeforderte angefragt
angegebenen angehalten angemeldete angetastet angezeigt angezeigtes angibt anidados anidamiento anno annonce anomalie
anonymise anota anotadas anotar ans anschalten ansiStyles ansprechende anstelle answer_challenge anteponi any
anyFailed anyFatal anything apagados apertura apilevel aplastada aplastamiento aplicado apparaatnummer apparaissent
apparemment apparently apparire appartient apparu appearing appel appeler appelle appellent appels append appended
appendere appending appendleft applicable applicare applications applicato applied appliquent apply applyQuotes
applyStyle applying approximative appuyer apropiada aptitude apuntan arbitraire arbitraires arbitrarias arbitrario
arbitrary arbre arbresque arc archiefdeel archiefdetails archiefelement archiva archivada archivage archiver archives
archiviare archiviata archiviazione archivierte archtectuuraanduiding archyDebugLogicalTree are area arfgrq arg arg1
arg2 arg2value argLen arg_strings_iter arg_strings_pattern arg_to_compile args argument argv arithmetic aritmetica
aritmetico around arquitecturas arrange arrangements arrastrando arreglar arruinada as as_complex asegura asegurarse
aside asignaciones asignado asignados asignaron ask asociativas assegna assertHrtime assignSingleSource assigne
assignment assistant associatifs association associative assoziativen assumendo assunto ast asterisco asyncKeyword at
atan2 atom atomare atomaren atp atravesar atteint attempting attendait attention attese attrs_then auch audit
auditData auditDiffs auditSubmission aufbewahren aufgerufen aufgerufene aufgetaucht aufgrund aufheben aufsteigende
aufsummierten aufzeichnen aufzulisten augmenter aumenta aumentar aura aurait ausante auseinander ausencia auslassen
auslesen ausrichten ausschalten ausstehende auszugebende auszulassen auszuwertenden autant autenticados autenticati
autenticidad auth authHeader authType auth_cram_md5 authenticating authentication authenticity authentifier
authentifiziert authmethod author auto autoDestroy auto_arg_index auto_squeeze_min_lines_title automatic automatisch
automatischer autonomamente autoreferencias autosquash autostash autour autres avail available avere averiguando avisa
aviser avisos avoid avoir avons avviato awaitDrain awaiter ayuda baba back backend backing backlog backslash backspace
badDownload bajo ballant ballast bar bare barra barras barre barrera basada basadas basado basculement basculer base
base64mime baseIds baseUrl base_compare base_fields base_locals basetrf1 bashCompletion bashbug basi basic basierten
basura batch batchsize bauen bbHash bbReq beanspruchten bearerToken because bedingten beep befehl befinden befindet
before before_get begin begin_dict begin_element beginnen beginnend beginnende beginning beginregel beginregelnummer
begon begonnen begrenzing behalte behavior behaviour behaviours beheersmap behoeft beiden beides beinhalten beiseite
bekend bekijken bel belangrijk belegt bell bell_on ben benannten benanntes beneden benennen benoemd benutzbar
benutzende benutzerfreundliches benutzerspezifische beperken berechnet bereits bereitstellen bereitstellt berekend
berekenen berichten beschikbaarheid beschikbare beschikt beschrijft beseitigt besides beslaat besoin besonderer besser
bestaan bestaande bestand bestanden bestandsargumenten bestandsgegevens bestandsindeling bestandsinhoud bestandslengte
bestandsnaam bestandsnaamcomponent bestandsomleidingen bestandspermissies bestandssoort bestandsstatus
bestandsstatusinfo bestandssyteem bestandstrigger bestemmingsbestanden bestimmte bestimt betekenissen betrachten
betreffen betreffende better beveiliging bevestigingen bevorzugen bewerken bewerking bewerkingscode bewerkte bewusst
beziehen bezig bg bgCyan bgpic bianchi biedt bien bigInt bigsize8 bijbehorende bijgehouden bijvoorbeeld bijwerking
bijwerkingenbestand bilden bin binLink binLinksOpts binRoot binaire binarias binaries binarios binary_compatability
bind bind_and_activate bindex bindsName bindseq bisecando bisecting bisher bisogna bisogno bit bitLen bitLength bitVal
bitmaps bitweises bj1 bj2 blackBG blaming blanc blanks bleiben blijkt blink_on bloccante block_suffix blocked
blockfinder blockierende blocking blocks blokgroottes blokken blokkering bloknummer bloquantes bloque bloqueable
bloqueado bloquer bmloISBuaWgh bname body bodySize body_encoding bolmo bom bom_found bondig bonitamente bonne bons
bool boolean bootstrap border born borrado borrow both boucles boundary bourrage bouwvereisten bovenstaande br braced
braceexpand bracketEqualsPos branch branchement branchname brauchbare braucht brazo break breakage breakpoint
breakpoint_linenumbers breaks breche brechen breiter breve bricht brightBlack brkint broadcastAddress broadly broken
bronbestanden bronmap bronnen broyer bs_buf bsd buchi bucketEntriesSync buena buffer buffered bufferedRequestCount
buffering bug bugs bugsTypos build buildCommitArgs buildType build_date built builtins buiten bulles bundleErr
bundledWanted bus busca buscan button1 button2 by byName byUser bye byline byte byteLen bytearray8 bytecount byteorder
bytes bytes4 bytes8 bytes_to_feed bytewaarde bz2 bzip cabecera cabeza cabezas cache cacheExtra cacheLinks cacheUid
cache_get cache_info cached cacher caches cada calculateDelta calcule calibrate callFinal callGitStatus callHandlers
call_tracing callables callback_args calledfuncs caller calls calltip_show cambiado cambiados cambiando cambio campos
can can_ cancela cancelar cancelling cancels candidate candidates cannot canonical canonicalDomain canonicaliza
canonicalize canonicalizedDomain canonique canonisation capabilities capability capacidades capo capturadores
captureWarnings capturer capturing car carecen careful carga cargado carica carried carte cartella cartouche
cartouches case casella cases casillas caso casse casser casuali cat catch causa causado cause caused causer causing
cb2 cbSize cbreak cela cell00 centered centrada central_directory_size centrata centraux century cerca cercare cercata
ceros cerrado cersrenoyl certAlg certType certain certainement certainly certains ces cette ceux cfgFile cfg_type
cfgdict2 cfichero cfield cfile cgi_info ch2 chain chaineopts chances change_indentwidth_event changelog changes
changeset changing chapeau chaque characterData characteristics charge chargements charger charset check
checkAdditional checkDataType checkEncoding checkForBrokenNode checkGit checkInt1 checkInt2 checkObj checkPackageFile
checkPropertyChange checkStatus checkStdout checkType checkVersion check_home check_saved checkhideid
checklookbehindgroup checkout checksums chiamata chiave chiavi chiffre child child_loggers choices_str choisir choose
chosen chown chunkEncoding chunks cible ciclo ciclos cidrString cidrSubnet cierre cifre cijfergroepering cima cinque
cipherStream circolari circostante circular circulares circumstances citation citazione clase class class_ classdict
clean_contents clearBuffer clef clefs cliArgs cliMetrics cliOpts client clientes clients clobber clock clock_seq_low
clonar clone cloned clones close closeSync closes closesocket closingBraces2 cmdCompl cmdWillOutput cmdline code1
code2op codepoint2name coderingstype codice codifiche cohort coincida coincidan coincidencia colSpan colType colisiona
colisionado collaborate collapse_rfc2231_value collateral_victims collecte collected collecting collegamento
collegarsi collide colliding collision colon colonna colonne color colorName coloration colored cols column
columnTypes columna columnas com coma comandi comando combinaison combinatie combination combinato combined combineren
come comenzar commado command command_string commandline commands comme comment comment_header commentaar commitArgs
commit_frame commiter commits committen committer committing common commonGypi commonly compIndex compact companion
compare_total compared comparer comparing comparison comparisons comparten compartida compat32 compatibility compgen
compilado compile_dests compiled complejas complementa complet completado complete completeWork complete_debug
completed completeringsvoorschrift completion completions componen componendo componentLookup componenten comportant
comportent comporter composant composed composiez composte composto compound compreso compresser compressie
compressiestrategie compressione compressor comprime comprimeren comprimido comprise compromise comptabiliser comptype
compuesta computeRollover computeSecret computed comunemente comunque con concatParams concatenare concatenate
concatenation concedido conceivable concepts concernant concisamente concluded concordando concordantes concordants
concordent concorder concorrenti concuerde concurrence concurrent concurrently cond condensed conditionals
conditionnel conditionnelle conditionnelles condname conectadas conectado conector conferma conffiles config
configFilename configNames configType configTypes configura configurada configuradas configurar configurati
configuratiemap configuration configurato configured confirm confirmation confirmer conflict conflicted conflicting
conflictuels conflit conflits conflitti confnew confold conforme confronti confronto connecter connection connectivity
connessa connexion conosciuta conscient consecutiva consecutivo conseil consente conservar conservarlos consider
considering consistance consiste consisting consistir consists console consommer constante construct constructie
construire consulter consultez consumir cont contained containers contando contante conteggio contenant contener
contenere conteniendo contentDir contentDisposition contentPath contentVer contents contenus contesti contesto
contexte contexts continuing contradice contrainte contraintes contraire contrario contrassegna contrassegnali
contrast contredit contribuent control controlado controladora controleert controlesommen controlesomregels
controllato controllo conv convenciones conversiespecificatie conversion convertIconv convert_charrefs converted
converteren convertido convertidos converties convertire convertissant convertito cookieCompare cop copiados copiar
copias copiati copie copier copies copio coproceso coprocesseur copyFromBuffer copy_abs copy_decimal copybufsize
copyright core corkReq corkedRequestsFree corners coro_repr coroutine corrected correctif corrections corregida
corregidos correo correspondant correspondent corresponding corretta corrige corrispondenti corrompidos corrompre
corrompus corrotta corrotto corrupted corruptos corta corte cosa cosine cost costituisce costo couldn countKeys
counterintuitive counterpart counting counts courrier court courte courtes cp875 cpuid crc crc32 creare creata create
createAjvInstance createBuildDir createCacheEntryStream createChild createCipheriv createDecipheriv createECDH
createEntryUpdateStream createLineStream createSigner createSocket createSocketErrorCountLastCheck createTimeout
createToken create_string_buffer creates creating creation creationIndex creazione credentials credits crescente creux
criptograma criteria croissantes cronologia cronologico crt crterase crtkill cruft csFile csid csv cte_header ctlecho
cuadruple cualesquier cualificador cualquier cuarto cuestionar cuidadoso cumple cumtime cumul cumulative cur curDomain
curindex curl currentErrorPath currentMinute currentTree current_frame current_handler cursaba cursor_blink custom
customInspect customRules cut cv_split cvars cwd cycle cycles cyclic da daarmee daarop dabei dado daemon dagegen dams
dan dangereuse dangereux dangerous dangerous_line_len dangerously danneggia danneggiare daran dare dash dass data
dataNxt dataPath dataPathArr dataProperties dataSchema dataSize dataStream dataTypes data_list data_size database
datas datastore date dates datumopmaak datumweergave dauerte davor day1 day_of_month_in_format days days1 days2 dbapi2
dd deaktivieren deaktiviert death deb deba debajo deben debugLogicalTree debugTree debugger decSmallNumber decide
decidere decimaal decimale decir decirme declarar declstartpos decodeURIComponent decoded_lines decodeert
decodificable decommenta decompresor decompressing decompressione decorate dedicato deelopdracht deep deepCloneArray
deepEqual default defaultCfg defaultCharUnicode defaultFile defaultHashAlgorithm defaultHwm defaultRelease
defaultSteps defaultTag defaultTemplate default_node default_section defekte deferred defineProperty defineProps
defines definidas definierten definiti definito defmod degenerate deity dejadas dejados del del_flags delante delattr
delayload deleteacl deleting delimit delimita delimitados delimited delivered delivery delta demanda demasiadas
demasiados demi demora demultiplexor denied denn denominato denotar denote denselben density depName dependa
dependencies dependent deprecadas deprecated depurar dequote der dereferenzia dereferenziert dernier derniers derramar
derselbe des desactivan desactivando desactualizada desactualizado desaguisado desalineados desalinedas desarrollo
descarta descartada descartan descendre descomponer desconocido describe described describing descripteurs description
descriptions descritas descrizione deseable deseado desemparejado desenredador deshabilitado deshalb designed
desincronizado desinstalarlo desmontables desplazado destDir destinado destination_pid destroyed detach detaillierte
detaillierter details detallados detect detected detenida determinar determinato determine detuvo devDir devKeys
devVer deve developer developers devenu devez deviations deviennent devolver devraient devrait df diagnose diagnostic
diagnostics diagnostique dialogue dice dichtheidsargument dict dictionaries died diejenigen dienen dient diepte dies
dieselbe diff diffTrees differ difference differences different differently diffstat difftool difieran difieren digest
digits dimensione dimenticarti dimenticato dimostrazione ding dir dir1 dirCache dirPacker dirait dire direccional
directivas directly directorios directriz dired direkt direttiva diretto dirs dirstat dirty disabling disattivazione
disc discard discards disciplina discovered disk disorder disordine disown dispari dispatchableObject dispersa
dispersion disperso dispiace display displayed displays disponibles disposition disques distante distinct distinto
distintos distribuer distribuita distribution distrugge dists ditto diventato divenuto divergenti diversi
diversificati divert diverted diverting divide divided divididos divisi divisions dngettext doBuild doOpenFile
doReverseSerial doSerialActions doWhich do_GET do_clear do_continue do_jump documentation doelbreedte doelnaam doelpad
doesChildVersionMatch doesnimport dollarExpressions domStr domains domini don donde done donnant donne door doorgeven
doorloop doppelten doraise dormant dossier dot dotext double doubleclickid doublecolon_len doux dovrebbe dovrebbero
down down_event download downloadNodeLib downloaded doxn dq_regexp draaiende drijvendekommagetal drittes drivesplits
drop dropping drucken druckt drukken drv_parts dry dryRun dselect dst dsync dtdst dubious duc due duidt dumpCfg
dumpScript dumpdir dumped dumps duplicaat duplicate duplicated durant durante duration durchreichen dure during
dwAvgBytesPerSec dwFlags dynamic dynamique dynamische earliest_connect easier easily ebcdic ecParams ecPublicKey ecc
eccesso echec echoing echok echonl echoprt edad edge edge32 editable edited editiert editwin eenheden eenzijdige
eerste efectuar efface effect effectief effectif effectuent effettua efficacement effizient eg egid eigener eigenes
eigentlich eight einbuchstabige eindeutig eindeutige einen eingebettetes eingegeben eingelesen eingerichtet
eingeschlossen eingesetzt eingestellte einhalten einige einlesen eintrat einzelnen einzig either ejecutan ejecutar ek
elaborazione elementi elenca elide eliminandone eliminarla eliminata elimino elke ell ellos emacs emacsclient email6
emails embarquer emit emitClose emits emittedEnd empaquetado empaquetar empaqueter empareja emparejar empfangen
emplacement emploi empotrado emptyline empujes emulator enAlgs enableLooseMode enablerlcompleter enables ename
encNumber encString encabezados encajan encaje encapsultation enclosing encodages encode encodeField encodePointHex
encodePositive encodePriority encodeURIComponent encode_7or8bit encode_base64 encoded_value encodedkey encontrados
encontramos encountered endReadableNT end_time endete ends enfilage enforce engeen enhances enkel enlaza enlazador
enlistment enmascarar enmendar enregistrant enregistrements ensamblado ensuring entfernen entgegennehmen enthaltener
enthielt entire entirely entity entpacken entpackten entrante entrare entrecomillada entrecomillar entregadas entrera
entries entriesStream entro entry_area entscheiden entsperren entsperrt entsprechenden enumerableOnly enumerar env
envReplace enviada enviados enviar envie environ environment envisagez envoi eof eof_callback eofkey epoch epochs
eq_default equality equivalence equivalent equivalentieklasse equivocada eran erase erforderlich erforderliche erlangt
erledigt ermittelt erneut ernstige errEmitted errMsg erraten errati errato erreichbar error errorClasses
errorSocketCountLastCheck errorSubclass errore errors errtrace erscheinen erscheint ersetztes erstellen erstem
erwartete erwartetem erwarteten erweiterter erzeuge erzeugten erzwinge es esauriti escamotage escapar escapeCommand
escape_decode escapecode escapedName escapen escaping escasos esce esclaves esclusive esclusivi escoge escribir
escrituras ese esegui esempio esetrabajo eso esos espace espanso especially especificada especificador especificara
especificarse esportati essai essayant essaye essentieel essentiel essenziell essenzielles esserci essere establecida
establecimiento estados estar estatal este estese estesi estimado estimate estrategias estratte estrecho estrictamente
estricto estructuras estuviera et etichettato etwas evaluaciones evaluate evaluated evaluatie evenienza evenly evenp
event eventNames every everything evidenzia evolution ewah exactement exakte examine exc_val excede exceeded
exceptKeyword exchange exchanges excl exclu excluant exclude_empty excluir exclusifs exclusion exclusions
exclusiveKeyword exclusivement exclute excluyendo exec execArgs execPath execl execlpe executableLocalModules executes
execution exemple exiger exist existan existant existants existe existence existent existente existentes existieren
existierender existing existingOnly existingTag existir exists expand expand_word_event expande expandida expandidas
expandiert expanding expect expected_pid expertise expire expireCheck explanation explications expliciet expliciete
explizit exploded exploitation exponentiation export exportadas exportierte exportmarkering exportstr expression
expressions ext extKeys ext_defaultCfg ext_keybind_section extendidas extending extension_suffixes extensions extent
externa external externally externes externo extproc extraProperties extra_compile_flags extra_group extractFileSync
extractStream extractall extracting extractions extrahierten extraire extraite extraordinarily extras extreme exts
faalde facendone fach faciliter facility facoltativi fact factor factores factors facts_found facultatif fahre fai
fail failPowershell failed failedInstalls fails failsafe failure faire faisant faite fake fall falla fallado falls
falsche falscher false falta faltantes fanout farlo fase fasi fatal fatale fatals fd1 feature feeds fehlen fehlende
fehler fehlerhaft fehlerhaften fehlgeschlagen fehlgeschlagenen fehlt festgelegter festzustellen fetch fetchAndRead
fetchDirectory fetchPackageMetadata fetched feuille few fflush fgets fi fich ficheros field fieldName fieldvalues fifo
figli file file1_range file2_range fileCompletion fileConfig fileCount fileName fileline filelink filename
filename_change_hook filenames files fill fillcolor filling filter filterFound filterStream filterWords
filter_function filtered filteren filters filtra filtradas filtrara filtro finalCalled finale finalisation finaliser
findAccessibleSync findAndRankRoles findChild findDNSSECHeader findOtherAuther findPrefix findSSHHeader findSync
findUser findVisualStudio2013 findVisualStudio2015 find_head_package finger fini finish finishInflating finish_accept
finished finit finite firma firmato firstmember fisico fisse five fixDependencies fixDescriptionField fixHomepageField
fixKeywordsField fixManField fixOwner fixOwnerSync fixPerms fixScriptsField flagged flagging flags1 flashdrives
flatName flatNameFromTree flattenTree float float8 floats flottant flottantes flow flujos flushed flushes fname fold
fold_binary folder folgender folle folli follow followAllRedirects followOriginalHttpMethod followRedirect followed
following fonctionnelle font fontpage fonts foo footer forEachKey forHost forbidden forceChown forceColor forceType
forced forces fordere foreach foregrounded forget forgetting form formContentType forma formal format formatException
formatFooter formatPackageStream formatResults format_option format_paragraph_event format_usage formatant formateada
formato formatos formats formattata formatted formattiertem formatyearpage formed forms fornite forniti forzadas
forzare forzati found foundSdkVer foundation fournie fournir fournis fournissant fouttoestand fp2 fpour fr fra
fractionner frag fragten frame frame_attr frame_code frame_font frame_gen frame_keyseq_advanced frame_paren1 frame_run
frame_trace_lines_opcodes framework frases freeLen freeSocketErrorListener freeSocketKeepAliveTimeout freeSockets
freed freedesktop_os_release freien freigegebenen friendly from fromBundle fromDiff fromGit fromJSON fromList
fromLocal fromNode fromPath fromlist fromordinal fromshare fseek fserrador fstype fsync fubhyq fueron fullData
fullPath fullblock func1 funcional funciones functie functional functionally fundResult fundingInfo fundingItem funny
funzionano funzionato fuori fuseaux fusion fuso futura futures fws gaarne gab game ganzen ganzzahlige gap garantiert
garbageCollect garde garder gauche ge geannuleerd gebeurt gebouwd gebruikelijk gebruiker gebruikt gebufferd gecachte
gecompileerd geconfigureerd gedecomprimeerd gedefinieerde gedifft gedumpt gefiltertem geforkte gegarandeerd gegeben
gegebenem gegeven gegevensmap gegroepeerd gehaltener gehandhaafde geheelgetaltype geheugen geht gekennzeichnet geklets
geklont gekoppeld geldige gelieve gelijken gelijktijdige gemaakt gemacht gemanipuleerd gemappt gemeinsam gemeinsame
gemischt gemonitorde genauso genegeerde general generalmente generata generate generateED25519 generateFromInstall
generateMetadata generateTokenIds generic generiche generics generieren genfile genommen genug gepacktes gepauzeerde
gepermuteerde geplaatste gepushed gerapporteerd gereed gereserveerd gescheitert geschickt geschiedenisbestand
geschiedenispositie gesetzt gesetztes gesorteerde gespeichert gestellte gestione gestionnaires gestire gestito
gestoppte gestopt gestore gestuurd gesuchte getAlg getAllCookies getApplicableMethods getBuffer getCertType
getConnection getContents getCookieStringSync getDate getDecoder getDefaultRepresentation getDigest getExtras
getFullPath getFullYear getHandlerNames getHighWaterMark getKey getKeyword getLatestNodejsVersion getLite
getLocalAddresses getLogFile getLogger getMandatoryRelease getManifest getMaxWidth getModuleCount getModuleName
getNanoSeconds getNodeModulesDirs getOwnPropertyDescriptor getOwnPropertyNames getProperty getPublicSuffix
getRandomValues getSections getSupportLevel getToolset getUTCDate getUTCDay getUTCHours getUTCMonth get_args get_atom
get_bpbynumber get_command_line get_config_var get_connection get_default get_display_name get_end_linenumber
get_endidx get_entity get_event_loop_policy get_extended_attribute get_from get_instructions get_intrinsic1_descs
get_intrinsic2_descs get_labels get_logger get_remote_proxy get_word getallenreeks getalsmatige getargvalues getattr
getdefaultencoding getoond getpgrp getrandbits getresult getriggerd getshapes getsource getting getypte gevaarlijke
geval gevallen geweigerd gewenste gewichtet geworden gezet gezielt gezien gezogen gid gilt gio git gitCommittish
gitattributes gitfile gitweb gives gleich gleichen gleicher gleiches glob globalExtended globalPackageJson globalRoot
globalen globales globbed globent globpat glossario glow glyphs gmail gmx gnu go_modes gone goto gpg gpl grado grafo
grafted grafts grammar grand grande graphic graphiques graphs grave gravi greater greenBG greffon greifen
grendelgebied grens grep groepsinformatie groepsnamen groot grosse grote groter group group_actions groupe grouped
groupement groupes grouping groups groups_of_3 grow gruppiert guardado guessed guillemets guion guitool gzip ha
haakjes habilitada habilitado habituel habituelles hablando hacer hacher hacia had_qp hadden haga hand handle
handleError handle_EOF handle_entityref handle_error handle_expect_100 handle_starttag handle_tk_events handled
handlerList handler_func_name handling handtekeningen hangt hangup happen hardlinks hardware harten harter hasAlias
hasContentSync hasEmptyArgumentBug hasGzipHeader hasHandlers hasHeader hasLock hasRequiresFromLock hasShrinkwrap
hasUnicode has_dualstack_ipv6 has_exc has_ipv6 hascompare hasfree hashEntry hashall hashed haute hauteur hayas haz hda
headBuf header header_name headersTarballRange headingStyle hechas heeft help helpDefault helpEnv helpGroup helpLines
helpPath helpSources help_exec helpen helper hen herausholen hereda herencia hergebruikt herhaalde herleide
herramienta herstarten herstellen hervorheben herzustellen heure heures hex hexTab hexadecimaal hexadecimal hextet
hhmm hidden hieltb hierarchies hierarchy hieronder highWaterMarkFrom highlightbackground highlighting highly hinaus
hinterlegt hinterlegten hiperprivilegiado histogramme historia historique hits hmac_new ho hoeven hold holding hole
homePattern homologue hoofdbestand hoofdmap hoofdnaam hoog hoogste hoogstens hoogstwaarschijnlijk hook hora horend
horizontale horizontalement horizontaux horloge horodatages hors hostedManifest hostnaam hostname hostnameMatched
hostnamen hosts hours housekeeping how howto hrtimeMillisec hrtimeNanosec htest html5 http2time huidige hulpbron
hulpteksten human hunk hup hupcl hyper hyphens iavail ibm ibs ich1 iconfile iconv iconvLite icrnl id idealTree idem
identical identico identifiants identification identificative identificativo identificato identificatore identifie
identified identifier identique identischen idiots idle idle_credits ids idx iedere iets iexten if ifExists iflag
ignorata ignore ignoreBody ignorePrepublish ignore_dangling_symlinks ignore_errors ignore_missing_files ignored
ignores ignoring ihm ihre ihrem ilegal illegal imag image imagen imbrication imcompatible immagine immediately
imminente imod impares impedisci implement implementada implementata implemented implementieren implementiert implicit
implicite implicitement implicites impliquant implique implizieren impliziert implizit importScripts importantes
importanza importateurs importatori imports imposed impossibilmente impossible impostandoli imposto imprevisto imprime
imprimer improperly in inList inMetrics inParent inStream in_change in_fstring inaccessibles inappropriate inattendues
inattendus incapable incidental incluant includeEnv include_filters includes including incluent inclusa incluses
inclusief inclusioni inclusive incoherente incolla incompatibel incompatible incomplet incondicional inconsistance
inconsistantes inconsistence inconsistency inconsistenti incontrano incontrario incorporated incorporer incorrect
incorrectly incr increasing increasing_level_traverse increment_until incrementally incrementalmente incremented
incrementeel incrementele incremento incrustada ind indefinida indefinidamente indem indent1 independente indexStream
index_to_wrap_before indexable indexed indicarne indicate indicated indicates indicato indicatore indice indicio
indicizzabile indietro indique indiquent indiquer indirect indirectamente indirectly individuelle indizar
indizierbares ineffective inesperadamente inet_ntoa inexact inexistante inferior inferiore inferiores infinis infinito
inflateShrinkwrap influential infoLog information informations infos infosectie ingepakte ingevoegd ingresso inherit
inherited inherits inicial inicializa inicializados inicio ininteligible initJson initState init_widgets initerName
initial initial_size initiale initialise initialisiert initializePromise initially initiaux iniziali inizializza
inizializzare iniziato inizio injertado inkompatibel inkompatible inkonsistent inkorrekte inkrementelle inlib inline
inmediaro inmediato inodes inotify inpck input inputErr input_codec input_trans inputrc inputs inschakelen insensibles
insert_text insertfilterafter insignificant inspecter inspringing instala instalaron installLocks installNewModules
installSteps installa installable installata installation installer installierbare installierter installiertes
installing instance instancia instant instrs instruction insuffisantes insuffisants int int4 int_to_decimal_string
intact integra integral integrity intend intentado intentionnel interact interactif interactifs interaction
interagieren interaktiven interaktiver intercambia intercambiado interceptera interception interdite interessato
interesting_normal interface interfaces interfere interference interior interleave intermedia intermediate intermixed
internal internas interne interner internes interpretadas interpretar interpretarlo interpreteren interpretieren
interpretiert interpretierter interprets interpunctietekens interrompu interrompue interrupted interruption
interruptions interruptor intestazioni intr introdotte introduce introducido introduisent introduites introduttivo
intuitive inutilisable inutilizable inutilizzabile invalde invalidHandler invalide invalides invece inversa
inversartige inversement inverted invertidas inviato invio invite invoca invoer invoereinde invoersnelheid
invoervelden invoked involves involving invoquer ipc ipcent ipv4_int ipv6_connect ipv6_mapped irgendein irgendeiner is
isAbsolute isAlias isBlack isBuiltinModule isClobberable isCompatible isCore isCruft isDefaultVersion isDiff
isDisconnectedCycle isENOENT isFatal isFile isFingerprint isFullySpecified isGenfun isIP isIdentity isKey
isNamedForLegacyIojs isNamedList isNativeEncoding isNew isNode isNode10 isObjectProto isOnlyOptional isOptDep
isOptional isPath isPersistent isPrivate isProd isPub isPublic isRegExp isRequest isSafeInteger isSemver isSignature
isSpace isTop isTransitive isUrl isValid isWindowsBash is_blocked is_callable is_int is_package is_protocol is_set
is_success is_zero is_zipfile isdir isgelijkteken isidentifier island islands isn ispackage ispeed issue
issuerUniqueID issues istep istruzione istruzioni isualizza iswrap item itemFamily item_1 iter_importers iterations
iterator itermonthdays itermonthdays2 itermonthdays4 izquierdo jack januari janv janvier jeden jeder jedoch jeglichen
jeton jetons job_counter joinuser jour journal jsEngine jsFprintf jsonFromStream jsonObj jsonOutputStream jsonPointer
jsonPointers julian jump junto just justified justo jython_sys_version_parser kan kanonisieren kdfOptsBuf
keepAliveMsecs keepAliveTimeout keinem kennelijk kennzeichnen keren kernel keuzelijst key keyBindings keyRef
keySetName keySize keyUsage keyValue key_1 keybindings keyencoding keyid keyring keyset_source keyspage keyword
keyword_only kill_word killed kleinere klone klopt know knownProfileKeys known_attrs kodiert kodierten kollidierende
kollidiert kolom kolomkoppen kolommen kombinieren kombiniert kombinierten komma kommagetrennter kommentieren
kompatibel kompiliert komprimierte konfektionierte konfigurierende konfigurierten konnten kontrollieren konvertieren
kopiert koppeling koppen korrekte kort krijg kruisverwijzing kumulierte kunnen kurze kwd_mark kwdefaults kws la
label_text labeling lack lacking lacks lade laisse lancez lange langem langes languages largeurs largo lastAccessed
lastError lastRun last_line lastheader lasti2lineno lastk lastre lastresp lasttypedstart lastvalue laten latency later
latest latter launchSendMetrics lcase leading least leave lecteur lectura leen leesbaar left_spaces legen leggi leitet
lejano length lequel les lesbare lesquels letras letter lettres letzten letztes leurs levelrange lexicographical
lezing liaison libFOO libFOO64 libFOO_64 libUrl64 libUrlArm64 libbzip2 libc liberato librairies licenseField licenses
lidiar lidnaam liefert lieferte liegende lieur lifecycleOpts ligero liggen like limieten limit limited limits limpiar
line_len line_num line_plurality line_prompts lineal lineat linecount linediff lineno_key lines linesep linguistique
link linkCache linkage linking links linux lire list2cmdline listFileSync listFromSource listTokens list_folders lista
listando listening_sock listet listinfo listing listmodules listtopics literal little liveContent livelli lkppo llegar
llena lmargin2 lmh load loadAllDepsIntoIdealTree loadConfigGypi loadExtraneous loadIdealTree loadListeners
loadNodeModules load_binint load_binint2 load_binpersid load_binunicode8 load_bytearray8 load_ext2 load_long1
load_reduce load_tail load_tuple3 loading localCompile localNodeModules localPrefix localRefs localWorker
localeCompare localeconv locali localizzate location lockFile lockFileName locked locking locs log logContents
logFunction logGroup logMultiprocessing logOutput logThreads log_date_time_string logged logger loggerMap logging
logica logico login_cram_md5 logisch logisches logout loi lokale lokales lone longer longitud longname longs looking
lookup loop_factory looseMode lors lorsque los lose losem losen losse lots love lowercase loze lpAttributeList lsb
lstat lt lu lucasSequence lukt lundi lunes lunghezza lynx lz_mode machine machinearchitectuur macro macros
maggiormente mailboxes mailen main mainErrorCount main_content main_widget mainly maintained maintainer maintaining
maintenance maintenir maintenu maintenue major makeArchy makeCommand makeFakeChild makeParentPath makePickle
makeTarget makeTypoWarning makeValidate make_header make_rmenu makes mal malloc malos man manDest managed management
manager_owned mancata mandatoria mandatoryRelease maneja manejador maniera manipolazione manipula manipule manipuler
manipuleren manipuliert manquants mantener mantenuta mantenuto mantiene manual manualmente manueel manuellement
manuelles many mapHas mapeado mapeados mappage mappatura mapped mappings marca marcas marcatori mark markEndTime
markStart markauto marker markeren markierte marking mars masajear maschinenlesbare masker maskieren maskiert masquer
massive master mata match matchAll matched mathRNG mauvais max maxCachedSessions maxConcurrency maxDataSize maxDecimal
maxDepth maxDigits maxLen maxSatisfying max_column max_width2 maximale maximales maximo maximum_version maxval may
maybeReadFile maybeSymlinkPath maybeThenable mdiff means meant measuring mechinst media median_grouped medida
meegegeven meegeven meerdelig meerduidig meet mehrdeutige mehrdeutigen mehrteiligen mehrteiliges meilleur meilleure
meist mejorados meld melden meldete memDeets member memberships membres memorias memorizzata memory menos
menschenlesbare menschenlesbarem menschenlesbarer menu menuEventDict menuItem menu_specs menubarItem mere merged
merges merging merken messages mesure met metaclass metadata metainfoWritten method methodFunction metricsLaunch
metricsProcess mette mettendo mezelf mfc mgk25 migrado migrare migrate migration migrierte minLevel minProperties
minTimeout minded minimal minimale minimiert minimizzare minorVersion minst minuscules minute minutes minuteurs minuto
minutos minvalue miroir mirrored mislukte mismatched misnamed misschien missgebildeter missing missingDeps
missingProperty missingRefs missingSchema misslingt mist mistake mittels mixin mixins mixtes mkdir mktemp mm mnemonic
mobile modPow mod_name modes modf modificable modificadores modificano modificatore modifie modified modifier
modifiers modifique modifiques modify modifyPackage moduleData modus modussen moet moeten moins mom momenteel mon
monetary monitor monitoraggio monitored monitoren montage monter monthdays2calendar monthdayscalendar months morceau
mort most mostra motivation mots mount moveModulesBack moveOldDestinationBack ms msBuild msBuildRegOpts msgFormat
msgid1 msgid2 mtime mtimeFilter much muestran multiArgs multibyte multicolored multiple multiplier multiply
multiplyTwo munge must mutex muy my myGid my_namespace na naam naamsverwijzingsvariabele nabij nachbessern
nacheinander nachlaufende nachzustellen nagezocht nameSort nameValidator nameref namespace_path namespaces naming
nanoseconden nanosecondes narrow narrowing nastri nave ncars near nearest necesarios need needChmod needDrain
needFinish needReadable needVer needing needs needsBin needsResolver needsShell negatieve negativ negativi negato
negli negotiating negotiation nei nell nello nested nesting net netloc netwerk neuem neuen neuer neueres neues neuf
neuinitialisieren neutralise new newEntries newField newGroup newLineRegex newLinesPresent newPart newRoster newSocket
newStore new_color new_exp new_path newer newest newlines newurl nextObj nextTick nfd nfs nichts nieuwer nil ninguno
ninth niveau niveaubereik niveaux nkwargs noMtime noNextMethod noProxyZone no_matching_rfc2965 no_neg_0 noch noclobber
noctty node2stacki nodeDir nodeExpFile nodeModulesPaths nodeSemver nodeVer nodelay nodes nodos nofollow nofree nolinks
nom nombraasiento nombrada nombrefichero nombrepkg nombres nommer noms non_printables nonblock nonexistent nongraphic
nonspecial normale normalen normaliser normalisieren normalizeEncoding normalizePerson normas normaux nosotros
notFoundError notazione note notez nothing noti notifier notify notifyAll notify_range notion notrunc notwendig
nounset nouvel nouvelles nowhere nplurals npmBin npmConfigPrefix npmInstallChecks npmParentDirectory npmUsage
npmVersion npquiet npxArgs ns ntest nuevos nul nulde null nullcontext nullo nullte nulvermenigvuldiger numHosts
numMessages num_pos numchars numera numerada numeradas numerar numerato numerazione numeric numerical numerischen
numerischer nummer nummerieren nummerierten nummeriertes nummering nuttige nutzbare nutze nutzlose obbligatori oben
obersten obeying obfuscate obj2 obj_name objc_getClass objdir objec objecos object objects objets obliga obligatoire
obligatoires obligatorischer oblique observing obsolescent obsolete obsoleted obsoleto obtenidas obtienen obvious
obwohl occupati occupato occupe occuper occupi occurrence octalString octaux oculta ocurran oddp oder ofdel offener
offers officielle offset offsets oficial ofill oflag oft often oggetto oh ohne oids okay oktales old oldBugs oldPkg
old_completer old_node old_state old_themes oldfp oldurl olvidar omdat ometti omgekeerd omgezet omis omissione omit
omiten omitir omits omvat on onClose onEnd onErr onExit onFulfilled onFulfillment onLine onReadable onRequest onSocket
onbehandeld onbekende onbruikbaar onderdrukt onderliggende ondersteunde ondersteuning ondersteunt onderwerp one onecmd
ongebufferd ongedaan ongelabeld ongelijk ongelijkheid onklaar onleesbaar online only onlyDev onnodige ont ontbrekende
ontkoppelen ontleden ontleed ontleedt ontvangt onverwacht onwriteDrain onwriteError onwriteStateUpdate op op1 opcodes
opdrachtregel opdrachttype opdrachtvervanging open_browser open_unix_connection opened openerPromise opening opens
opensshCipherInfo operacional operands operar operativo opgedeeld opgegeven opgehangen opgemaakt opgesplitst opgeven
ophogen opmaakreeks opnieuw oportunidad opruimen optCheck optType opt_flags opt_type optieletter optiereeks optimal
optimale optimisations optimizada optimize optionKeyFromName optionTypes optionalBool optionalBuffer optionalFinite
optionalRelease optionalen optionales options optreden optstring opvragen opvulwaarde opwaardeerbaar opzichte opzij
opzioni or ord ordenado ordenar ordering ordinaire ordinary ordinato ordine ordonnancement ordre org orientadas orig
origPrepareStackTrace orig_buffer origen origin originalHost originalInput original_init_subclass origine origsize
orizzontalmente os_release_unescape oseek ostacolo other other_calledfuncs other_key others otras ottenuto ottieni
oublier oud our out_of_range outdated outlinewidth outputDir outputStream outputs outputting outrepassant overall
overeen overflow overlap overlapping overlaps overlay overloaded overrideDistUrl overrides overschrijven overview
overwrite overwrite_doc overwriting own_annotations ownership pack packageMetadata packageQuantity packagename
packages packaging packed packfile packing padOctal padcomponent padded padding pads pager pages paginabreedte
paginareeks paginascheiding pagineur pair pairing pakketarchiefbackend pakketbeheer pakketbronnen
pakkettriggerhulpmiddel pakketvelden pakketvorm palabra papel papier paquet paquetes para parado parallel parallelle
param parameter parametri parametro params parando parce parcouru pareja paren paren_style_type paren_time_title
parenb parenright parent parentNode parentheses parents parfaitement parfois parity parlando parmi parmrk parrafadas
parse parse150 parse227 parseArgv parseAsn1 parseBool parseDSAasn1 parseDateTime parseDigits parseJson parseKV
parseKeys parseMan parseMonth parseNonShell parseObject parsePerson parsePkgLock parsePrivateKey parseQueryStringKeys
parseShell parseSignature parseTime parseable parseaddr parsed parsedRef parsedate_tz part partLookup part_strings
partes partialUpdate partialclone partials particulier partido partiel partiell partiellen partielles parties partire
parts parts1 pasada pasados pasarlo pase paso pass passaggio passando passare passed passend passendem passenden
passendes passes passi passieren passieve passif passingSchemas password passwords pat patcher patches patching
patchlevel patchs pathExample pathMatch pathMatcher path_rest pathdirs pathname pathname2url pathspec patron patrones
pattern patternProperties pauseStreams pausieren pax paxutils pcent pclmul pedazo peer peerDependencies
peerDependenciesMeta peerInvalid peerPkg pen pendente pending people per percentage percorso perdue perdus perform
performance performances periodic periods perjudica permanentemente permanently permessa permettant permettre permises
permisos permission permissions permita permitted permutado permutation permuteDomain permutierten persa
persistVersion persistent_id persistente person personnaliser personnes perte petites peut pgrp phantomChildren phase
phase0 phase4 phase4_closure phased phraseends phrases physical pickManifestFromRegistryMetadata pickMem pickRegistry
picking picorer pidfd pieces piefel piena pieni pierde pipe_data_received pkgPath pkl1 pl1 place placeholder plain
plainManifest plainObjects plakken plakt plan plantilla plantillas platform_version platformafhankelijke platzieren
plausible please pleine plistlib pluto poderes poids point pointe pointeur polygonitem pool pop pop3 popd popular
populate populated port_specified porta portabel pos64 pos_count posibles position positional positionieren
positioniert positionnement positions positions_gen positiv positive positiver positives posiziona possa posseduto
possibilities possibility possible possible_kwargs possono postInstallSteps posta postcmd postergadas postimage
postimmagine postinst potato potentially potentiellement potrebbe potrebbero pourcentage pourra pourrait poursuivre
poussez pow10 power pratique pre precedence precedente precedenti preceding preceduta precisan predecrementar
predefinido predeterminados predicativo prefer preferably preferred prefix prefixed prefixen prefixing pregunta
pregunto premature premier prend preparar prepare prepareDirectory preparing preprocesamiento prerequisite
prerrequisitos presencia present presentano presente preserveSymlinks preserving preset prestados presumed prevailing
prevale prevedi prevent previousPath previously primaries primario primary primary_char primero primi
primitiveConstructors primitives primos principio printFullReport printJSON printParseableReport printPlatform
print_list print_log print_version print_window printable printed prints prises privBuf privilegios probable
probableName probablement probablemente probar probe1 probe2 proberen probiert probleemoplosser procediendo
procedimiento procedures proceed procentteken proces procesados procesafsluiting procesnummer processObj processUid
processUmask processes processeur processing processor processoren processu prochaine proche prodDeps prodSpec product
produisent produzieren profile profundo programado programando programme programmeerfout programmer programming
progress progression prohibidas prohibido prohibited projectScope projection prompt prompted pronto propagating proper
properly properties property propietarios proporciona proporcionadas proporcionado proporcionados proporcionando
proporcionen proposto proprement prossimo protected protetti protocol protocols provenant provenir provide
providedName providing provisto provoca provoquer proxyHeaderWhiteList proxyHost prunable pryear ps2 ps4 psargs pseudo
pseudocode ptext ptx pty_name pu pubKey pubblicizzato publicKey publicado publication publics publier publish
publishInfo publizieren pudo puissances puissent puliti pull pulled pulls pulpo pulse punctuation punta puntano
puntero punteros puo purga purger purging purposes push pushd pushed pushing put putting pwd pybytearray pydll python
python_version_tuple qsParseOptions quadruple quadstate qual qualcuno quale qualificata qualificateur quanto quantum
quasi queden quello quepan queries query queryObj queryString querying question questions quick quiera quiet quisiste
quit quitada quitter quote quotient raccourci raccourcies race races racine radd radiobuttons raffle rainbowColors
raiseExceptions raise_on_defect ranOut range range_iterator ranges ranked rapatriement rapatrier rapides rapport
rapporter rappresentazione rarement raro rastreada rastrear rate rationnelle rationnels raw_requestline razones rcFile
rcfile reachability reachable reached read readAllLinks readAndResolve readBuffer readBundled readDNSSECPrivateKey
readDNSSECRSAPrivateKey readEmail readFile readFileAsync readFiles readLocalPackageData readLocalPkg readMPInt readOTP
readPackageJson readPackageTree readPart readPartial readPassword readPkcs1DSAPrivate readPkcs1ECDSAPrivate
readPkcs1ECDSAPublic readPkcs1RSAPublic readPkcs8ECDSAPrivate readShebang readShrinkwrap readStream readString
readUInt16BE readUInt8 readUserInfo read_bytearray8 read_bytes1 read_bytes4 read_int4 read_signed read_string4
read_stringnl_noescape read_uint1 read_uint4 read_uint8 read_unicodestring1 readableEnded readableListening readarray
readdirSync readingMore readlink readonly reads ready real realEmit real_stop reales realizaron reallyExit reapply
reasons reassembled rebasada rebasage rebasan rebasant rebuildBundles rebuildIndex receipt received receives receiving
recente recentfiles_message recenti recht rechtstreeks recibir recipients reclaimedSize recloner recode recommande
recommendation recompacter reconcile reconciliar reconnaissable reconnu reconnue reconnus record recorrido recouvrir
recover recreate recuperati recurrir recursief recursieve recursif recursing recursion recursive recursive_selector
recursively recursivo recv_bytes recvar recycled redactUserSecret redefinir reden redessinera redirect redirection
redirections redirectsFollowed reduce reduceRight reduces reducido redundante reeller reempaquetado ref refCode
refIndex refKeywords refVal refValCode refcounting refer referenced referenciado referenziare referenzieren referido
refiere refine reflect reflog reflogs refname reformat refrasear refrescar refreshing refs refspec regMSBuild regVC7
regelafkapping regeldeel regexp register registered registering registra registrados registrazione registres regla
regolarmente regresar reguardo regular rehace reicht reimplement reimplementiert reindirizzare reiniciar
reinstallation reinstreq reintentarse reintento reject rejected rejecting rejectionHandler rejouer rekenkundige
rekursiv relaties relatifs relation relationships relativeDateFactory relativi relativo relaxe relays relocaliser
remaining remaining_space remapeadas remarques remballer remise remote_stack_viewer remotos removable removeAdditional
removeAllListeners removeBase removeCookies removeDir removeExtraneous removeHandler removeHeader removeLink
removeLocalRef removeMethod removeNode removeRefererHeader removeSchema removed removing remplazar renames rencontre
rend rendent render rendimiento renombramientos renomme renvoi rep repair repaquetage repeat repeatedly repeats
replaceDollarWithPercentPair replaceInfo replacePackageMap replace_paths_in_code replaced replacing reply repo report
report_ reportar reporting reports repository repr_int reprend represent representando representations reprimiendo
reproduction reproduire reqOpts requestedPath requests requiere requiert requireParent required requirements requise
requises requisiti rerun rescheduled reservekoppeling reservieren resetMetadata resetting resi residuo resolutions
resolve resolveCommand resolvePromise resolveRef resolved resolvedRef respaldo responsables response ressemblant
ressemble ressource restaura restaurer restoreOldNodeModules restreindre restrict restricted restriction restrictions
restrizioni resultaat resultado resultados resultante resultantes resulted resulting resultsign resume resumeScheduled
resume_writing resumen resumes retain retard retenu retenus retirado retirant retire retirer retornar retour retourne
retrieve retrieveDependencies retrieving retryMax retryWrapper return_ok return_self return_when reubicables
reubicacion reubicaciones reubicado reubicar reusar reuse reused revar revenir reverted revertida revisado revision
revisionata revocation rewinding rewritten rfc2047 rfc2047_matcher rfc2109 rfc2109_as_netscape rfc2109_as_ns
rfc2231_params rfc2342 rfc2965 rfc2965_hdrs rfc7231 rfc822 rfc850 riassunto riavvolgere ricavato richiede richiesta
richtlijn ricombinazione ricorsione ricreare ridenominazioni riempie riesce rifiutato riga right rightSlash rightpos
riguardano riguardo rimanente rimosso rimuovo rinominare rinominarlo riordinate ripetizioni ripiegare ripiego
riportando ripristinare ripristinati risolto risultano ritroso riusabile rlimit rmMan rmMans rmdir rmode rmt roher
role roles roll rompe root rootItems rootSchema rotatifs rotti rough round rounding roundtrip routines rouvrir rowdict
rows rpc rprnt rsaAlgFromOptions rsh rstrip rstripping ruleErrs ruleModules runJob runLifecycle
runPostinstallTopLevelLifecycles runScript runlevel runners running ruoli rustine rustines rutas sabe safe saferepr
sagen said salida saliente salta saltado saltarlas saltarse same samengedrukt samenstellen sameopenfile sammle sanidad
sanity sappia sarebbero satisfaisante satisfaites satisfied satisfy sauvegardes save saveBundle saveRequested saveSpec
save_as save_bool save_marks save_required savoir saw saying says sbagliata sbin sbloccalo scegli scegliere schaffen
schakelt schalen scheduled schedules scheduling scheider scheidingsteken scheinen scheiterte schemaHasRules
schemaKeyRef schemaKeys schemaLinks schemaPath schemaPromise schemaUnknownRules schemaValue schijfruimte schlug
schonen schreiben schreibt schrijfbeveiligd schrijffouten schrikkelseconde schwerwiegend sciolto sconosciuta
scopedRegistries scopedRegistry scopeifyScope scopo score scriptLocation script_dir script_from_examples scripting
scritti scritto scrubRequires se sea search searchFiles searched searching seccional seconde secondes secret secs1
sectie section section_number sectname securely security sed seem segment segment_name segnalato segnale seguendo
segui seguido seguimiento seguir sehr sei sein seiner sel_registerName seleccionado seleccionar seleccionaron select
select_exists selected selecties selection selections selectively seleziona self selfOwner selten semaine semantically
semantics semantiek semplice semplicemente semverRange send sending sendmail sensated sensibles sent sentence
sentencia sentido separated separator_location seqtouche sequence sequencer sequentially ser seri serializeDate
servant serverAuth serverseitige setAction setAutoPadding setExpires setHeaders setKey setPrefix setPrompt setReadable
setRequestHeader setUTCFullYear setUTCHours setWarnings set_blocking set_cdata_mode set_continue
set_default_verify_paths set_description set_obj set_param set_region set_seq1 set_seq2 set_sequences set_tunnel
set_width setenv setlocale setmark sets setting setupApp setze seuls sfid sfondo sfruttare sha sha1 sha224 sha3_224
sha3_256 sha512 shake_256 share shared shared_app shared_memory sharepoint shebangCommand shedpage shellArgs shimFiles
shipped shortcut shorter shortlog should shouldFlush shouldKeepAlive shouldRetry shouldScrubSpec shouldUpdate shouldn
show show_stack_frame show_window showfirst shown showpkg showtraceback shredded shuffle si sia sich sicher
sichergestellt sideband sido sie sig sigObj sigOffset sign signAsync signRequest signWith signaalnummers signalen
signame signe signieren signierte signierten signification signifier signifies signifikant signify signum sigprocmask
sigue sigues siguiente silencieusement sillyInt similaire simpleWrite simplemente simulatie simulating simulazione
sincronizada single singola singolo sinistro sinonimi site six size sizeError sizePart sizehint sizes
skipDecodeWarning skipENOENT skipOptional skipTest skipValidation skip_check_and_raise skipped slaafkoppeling
slaafnaam slash slashes slave sleutel sleutels slot slow_callback_duration sluit small smaller smart snapshot
sniff_base64 sobald sobran sobredesbordamiento socket socket_type socketbuffer soft software soglia soient soit
solches soli solicitadas solucionar some someData someMoreData someProperties someone sommen sommes sono sonstige
sonstigen soorten soporta sopprimere sortActions sort_arg_dict sort_arg_dict_default sort_dicts sorte sorted
sorteerregels sorteren sortiere sortieren sortierte sorties sortir sospechosamente sospensione sostituisce
sottocomandi sottodirectory sottofiltro sottoposte soucis soumission sound sourceInt64 sous sousroutine sovrappone
sovrascritte sovrascritti sovrascriverli sovrascrivi sowohl spaces spatiegescheiden spawn spawned spawnv_passfds spazi
spazzatura specificandoli specification specifications specifierValue specifying specs speichern speichert spent
sperren sperrte spezialisierten spezielle speziellen spezifizieren spiegelserversynchronisatie splitpoint sporca
sporco spostamento spostati springen sprintf sqrt2 sqrt2pi squash squeeze_current_text squelched squfof src srx1 srx2
ss sshBase64Format ssock ssw_aix_72 st_file_attributes stabilize stable stableFamily stableStringify stack stackslice
staff stageBundledModule stageFrom stages stale stampItems stampano stampare standaardgrootte standaardopmaak stands
stapelgrootte start startBlockSize startSequence startTime start_time started startet starteten starts startteken
starttime startup_shell_on stata state_setter states static_order staticmethod statique statistics statistiques
statoverride stats stattable statuer status statusChanged statut stdbuf stderr_seq stdlib stdout stellt stellte step
steps stessa stetig stia stiamo stick sticky stijl stile still stille stimmen stock stocker stockera stop stopRunning
stop_event stopped stoppen stopposities stoppt stops stoptekens storage store str strange strategie strategy stream
streamen strengere strepen stretched strict strict_ns_set_initial_dollar stricter string string1 stringMode stringhe
stringifyOptions strings stripcolor stripping stroom struct structure strumento struttura strutture stty stuck study1
stukgemaakt sturen stuurtekens styles su subcasilla subcomando subcommands subdirectorio subdirectorios subespacios
subi subissent submap submit subnets subopdrachten subparts subprocesses subrayado subroutine subscript subsecciones
subsequence subslices substituting substitutions substr substring subtraction succeeds success_result successfully
succesvol sucesivamente suff sufficient suffisso suficiente suggerimento suggerisce suggeriti suggesting suggests
sugiriendo suivra suivre sujeto sujetos sull suma sumas suministrada summaries summarizing summary sums supercedido
superficiale superficiel superficielle supers superuser superusuario supplied supporte supporter supports
supportsNodeEncodingsExtension supportsStreams supposant suppresses supprimant supprimez supuestamente surcharge sure
surtout surveille survenue survenus survient suspendre suspendus suspension sviluppatori svr4 swRequires switch swtch
sxy symboles symbolic symbolischen symlink symlinkTarget symlinks symmetrischer syncErr syncWrap syncen synchronisatie
synchronisation synchronize synchronized synchronizing syncing synonym synonymes synopsisFromOpt syntaktisch syntax
syntaxiquement sys_excepthook sysroot systeemfout systeemgebruiker systeemprocessen system systems systemweit
taakaanduidingen taakafsluiting taalregio tables tabpositie tabsize tabulations tabulatori tabulazioni tacite
tag_delete tag_names tag_remove taggen tags tail take takes takewhile tal tandem tape tapez tar tarOpt tarballUrl
tarea tarfile target targetPath targetlist targetsParent task tasks tbbq tcflush tclver tcp te team technique tee
teilen tel teleported tell telles tels tempFilename tempObj templates temporalmente temporaries temporarily temporary
temps ten tend tengan teniendo tenir tentata tenzij tercer term terme termes terminaison terminal terminale
terminaleigenschappen terminalkarakteristieken terminando terminant terminar terminate_subprocess terminates
terminateurs terminator terminatori termine terminent terminology termstr test test_seq1 test_sidebar testable
testbarer testen tester testing tests tex text0 text1 textOutputStream texte textual textvariable tfaNotRequired th
that theirHash2 theirs themselves then thenRemove thenSch there therefore these theseErrors they things third thorough
thread threadName threaded threading throw throwError thus ties tijd tijdelijk tijden tijeras tillDone timbre
time2netscape timeValue timeoutOps timeoutSocketCount timezone tipizzata tipo tld tmpPrefix tmpTar tmpValue to
toBase64 toCell toFile toLowerCase toModules toPublic toTrim toUpperCase to_parse tobytes toch toegangstijd toekenning
toekenningsfout toestaan toevoegen toggle tolti tomar tonend took tools topLevel topLevelLifecycles topic toplevel
topological topologischer tostop tot totaal total totalEntrySize toucher toujours tourner toutes tp tracci tracciano
tracciata trace trace_traceback traced track tracking traditionele traditionnel traditionnels traduction trailer
traiter tranne trans_36 transaction transfer transferred transfers transferts transformation transformations
transformed transition translate translateLevel translateTree translating transmis transmission transp transportables
trap traps trasferimento trasferire trata tratable trattare travers traversamento traversante traverser treat tree
trees treply tries2 trigger triggerafhandeling triggered triggernaam triggernamen triggers triggersyntaxis
triggerverwerking trigname trillizo trimestre trimmed trivial triviale triviales trivialmente triviaux trois tronca
troncare troncation troncatures trouve trova trozos trucs truly truncate truncateMarker truncated truncation
trust_server_pasv_ipv4_address try ts2 tss ttyname tu tuo turn turned tutorial tuttavia tutte tweak tweezijdige twr
type type2mode typeDefs typeList typePrefix typeSchema type_var_tuple_encountered typechange typename types typically
typing tz_comps ubicada ubicar ucFirst ucase ucd_3_2_0 uel ugo ugoa ugualmente uhigh uid uint8 uitbreiding uitgebreide
uitgepakt uitgeschakeld uitstaande uitstellen uitter uitvoer uitvoerbaar uitvoerbreedte uitvoeropmaak uitvoerpijp
uitvoerstatistieken uitvulling ulp ultima umask umbenennen umbrechen umgekehrten umgeleitet umgewandelt umkehren
umkodieren umleiten umzubenennen unParsePerson unadvertised unaire unallocated unambiguous unannotated unario unary
unauthenticated unauthorized unbackup unbalanced unbekannte unbekannter unbenutzbares unbestimmt unborn unbrauchbarer
unbuffered unchanged uncleanly unclear unclosed unconfigured und undecided undef undefined undeletedModuleMatches
understand undisplay undiverted undo undoExtendNodeEncodings unechten unerreichbar unerwartetem unerwarteten unex
ungepackter ungepufferte ungerade uni2 unicode unicodestring4 uniek uniformly uninitialisiertes union units universal
universaler unix unknown unknownFormats unknownHostedUrl unlinkSync unload_extensions unlocked unmarkauto unmatched
unmerged unmount unneeded uno unordered unpacking unparsable unpickles unpipeInfo unportable unprocessed unreadable
unrecognized unrecoverable unreferenced unreferenziertes unrelated unreleased unresolvable unresolved uns unsafePerm
unsauberes unsets unshallow unsicher unsortierte unstage unstashen unsupported unten unterhalb unterscheiden
unterschiedliche untersucht untracked unusable unversionierten unversionierter unvorteilhafteste upTime
updateLocalDeps updatePackage updateShrinkwrap update_screen upgraded upgrading upon upper uppercase uriPrev
url2pathname urlParse urn us us2 usage usando usarla usarse usate usati uscito usdouble useLite useNextTick usePattern
usePos useVertxTimer used usepc userExtns userSubjects user_input_insert_tags users uses usesIntegrity usingBuiltin
usr ustar usted usual usually utente utenti utf8 utf8_enabled utf8_mode utiliada utilicen utilidades utilisables
utilisation utilisent utilities utilizar utilizzabile utilizzare utilizzato utime utmp uuid1 uuid3 uuid4 uuid5 val1
val2 valResult valesse valid validArch validForNewPackages validUntil validamente validateAlgorithm validateGenerator
validateJsonObject validateJsonObjectJS validateLicense validatePath validateSemver validateString validateTree
validated validati validationError valideren valides validity valorada valt values valutata valutato valutazione
vanishes vanwege var2 varOccurences varReplace var_changed_custom_name vararg varbuf variable variableValuePairs
variant vars vastpinnen vaststellen ve veces vectorielles veel veilig veldbreedte velocizzare vendredi ver veraltete
veranderen verandert veranlasste verantwoordelijk verarbeitete verbetert verbinden verblieben verbosely verbraucht
verdaderas verder verdoezelde vereint vereisten vereistenprobleem verfassen vergleiche vergrendeling
vergrendelingsbestand vergroten verificando verificatosi verified verifyContent verifySignature verifying verirrte
verkeert verkleinen verkorten verlinkt vernichtet vernietiging verplaatsing verplicht verrouillable verrouiller vers
versa verschiedenen verschmelzen verschoben verschobene verschuiven versehen versetzt versiebeheersysteem versieloos
versies version versionMajor versionMinor versionSemver versione versioned versionierten versteckte verstuurde
verteiltes verticale verticaux verwachte verweigere verweisenden verweiste verwenden verwendeten verwerkte verwezen
verwijderde verwijdert verwijzen verwirft verworfen very veryverbose verzameling veut vez vi viceversa vicino vida
vidange vie vieilles vieler vielleicht viene vietata view viewMan viewing vinculado vinculo virgule virtuale virtueel
virtuel virtuell visibles visit_ClassDef visit_Expr visit_FunctionDef visit_MatchMapping visit_MatchStar
visit_ParamSpec visit_SetComp vista visualiser visualiseur visualizer visualizza visualizzare visualizzarli
visualizzatore vita vminfo voglia volatiles volcados voll voltooiing volume volumes volviendo voorbereid voorbij
voorlaatste voorloopspaties voorvereisten voorvoegen voorwerp voorziet voran voreingestellte vorgehen vorgeschlagen
vorgeschlagenen vorhanden vorhandener vorhergehende vorhergehender vorkommen vormen vorzeitig vorzeitiges
vorzubereiten vorzumerken vos votre vouliez voyez vrai vraies vraiment vraisemblablement vreemd vreemde vrijdag
vrijelijk vrijgeven vrijwel vsPath vu vue vulnFixCount waarde waardeloos wachtstatuscode wahr wahrscheinlich waiting
wanorde war warn warnObj warned warnings warranty wartender watched watching wbufsize wd we weaknesses weakref_entry
web week week1monday weergegeven weggegooid weggelassenes weglaten wegschrijven weird weiteren welche welchem welches
welk wen wenig wenige went werase were werkelijk werkmap weshalb whenever whether whichmodule whiteBG whitespace whose
why wichtig wide widerspricht widgetinsert width wiederherzustellen wiederholen wiederholenden wiederholte
wiederholten wiederverwendbaren wijderen wijst wijziging wijzigingstijdsstempels will wilt win32 win32evtlog
win32evtlogutil win_width_int wink wipesync wish wissen with withInit withTmp withUnicode without wm_iconname wodurch
wohlgeformt wollten worden words worked workerFarm working works worktree worktrees would wrap wrap_exception
wrappedMove wrapping wrapvar writableDestroyed writableEnded writableHighWaterMark writableStateBufferGetter write
writeBuffer writeChar writeDateHeader writeECDSA writeECDSACurve writeFile writeLen writeLength writeNull writePkcs1
writePkcs1DSAPrivate writePkcs1DSAPublic writePkcs1ECDSAPrivate writePkcs1ECDSAPublic writePkcs1RSAPublic
writePkcs8DSAPublic writePkcs8ECDSAPrivate writePkcs8ECDSAPublic writePkcs8RSAPublic writeStringArray writeTBSCert
writeVerifile write_history write_item writelock writes wroteLogFile wurde www wxrwxr xatom xattr xml xtrace xz year
yeardays2calendar years yes yet yielding you yours yourself yscrollcommand yum zap zaps zeichenorientierte zeigende
zeigender zelden zenden zero zeroed zeros zeroth zet zetten ziehen zin zinloos zinvol zipimporter zit zlib zodat
zoekcriteria zone zoneHost zoneParts zorgt zowel zscore zshExists zstd zufrieden zugegriffen zugleich zugreifen zulke
zur zurzeit zusammenhalten zusammenziehen zutrifft zuvor zweiter zwischengespeicherte
""".split()
